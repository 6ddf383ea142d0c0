-- Current 1m bars whose OHLC mean is more than 0.05 percent above VWAP.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1)
SELECT symbol, open_time, 'VWAP_BULLISH' AS alert_type, 'HIGH' AS severity, epoch_ms(open_time) AS "timestamp",
       CAST((CAST(open_price AS DECIMAL(38,10)) + close_price + high_price + low_price) * CAST(0.25 AS DECIMAL(3,2)) AS DECIMAL(38,10)) AS mean_price,
       vwap, volume AS amount
FROM cur
WHERE "interval" = '1m'
  AND (CAST(open_price AS DECIMAL(38,10)) + close_price + high_price + low_price) > CAST(vwap AS DECIMAL(38,10)) * CAST(4.002 AS DECIMAL(10,4))
