-- Push envelopes of the latest closed, unexpired bar per dashboard symbol and live interval at 2026-11-11 23:59:30 UTC.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1),
pushed AS (SELECT DISTINCT symbol FROM symbol_list WHERE push_enabled),
closed AS (
  SELECT c.* FROM cur c JOIN pushed p ON p.symbol = c.symbol
  WHERE "interval" IN ('1m', '5m', '1h') AND epoch_ms(open_time) + CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000 END <= 1794441570000
  QUALIFY row_number() OVER (PARTITION BY c.symbol, "interval" ORDER BY open_time DESC) = 1)
SELECT symbol, "interval", open_time,
       '{"type":"kline","symbol":' || to_json(symbol) || ',"interval":' || to_json("interval") || ',"data":' || '{"symbol":' || to_json(symbol) || ',"interval":' || to_json("interval") || ',"openTime":' || CAST(epoch_ms(open_time) AS VARCHAR) || ',"closeTime":' || CAST(epoch_ms(open_time) + CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000 END - 1 AS VARCHAR) || ',"open":' || CAST(open_price AS VARCHAR) || ',"high":' || CAST(high_price AS VARCHAR) || ',"low":' || CAST(low_price AS VARCHAR) || ',"close":' || CAST(close_price AS VARCHAR) || ',"volume":' || CAST(volume AS VARCHAR) || ',"vwap":' || CAST(vwap AS VARCHAR) || ',"tradeCount":' || CAST(trade_count AS VARCHAR) || '}' || '}' AS message
FROM closed WHERE 1794441570000 < epoch_ms(open_time) + CASE "interval" WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000 END + 60000
