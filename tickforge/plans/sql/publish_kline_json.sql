-- Current 1m, 5m and 1h bars as JSON messages of the per-interval bar topics.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1)
SELECT symbol, "interval", open_time, 'kline-' || "interval" AS topic, '{"symbol":' || to_json(symbol) || ',"interval":' || to_json("interval") || ',"openTime":' || CAST(epoch_ms(open_time) AS VARCHAR) || ',"closeTime":' || CAST(epoch_ms(open_time) + CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000 END - 1 AS VARCHAR) || ',"open":' || CAST(open_price AS VARCHAR) || ',"high":' || CAST(high_price AS VARCHAR) || ',"low":' || CAST(low_price AS VARCHAR) || ',"close":' || CAST(close_price AS VARCHAR) || ',"volume":' || CAST(volume AS VARCHAR) || ',"vwap":' || CAST(vwap AS VARCHAR) || ',"tradeCount":' || CAST(trade_count AS VARCHAR) || '}' AS "value"
FROM cur WHERE "interval" IN ('1m', '5m', '1h')
