-- VWAP divergence alerts walked per symbol in time order: emitted when none was emitted yet or the last
-- emitted one is more than 60 000 ms earlier.
WITH RECURSIVE cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1),
flagged AS (
SELECT symbol, open_time, 'VWAP_BULLISH' AS alert_type, 'HIGH' AS severity, epoch_ms(open_time) AS "timestamp",
       CAST((CAST(open_price AS DECIMAL(38,10)) + close_price + high_price + low_price) * CAST(0.25 AS DECIMAL(3,2)) AS DECIMAL(38,10)) AS mean_price,
       vwap, volume AS amount
FROM cur
WHERE "interval" = '1m'
  AND (CAST(open_price AS DECIMAL(38,10)) + close_price + high_price + low_price) > CAST(vwap AS DECIMAL(38,10)) * CAST(4.002 AS DECIMAL(10,4))),
walk AS (
  SELECT symbol, min("timestamp") AS t FROM flagged GROUP BY symbol
  UNION ALL
  SELECT w.symbol, (SELECT min(f."timestamp") FROM flagged f WHERE f.symbol = w.symbol AND f."timestamp" > w.t + 60000)
  FROM walk w WHERE w.t IS NOT NULL)
SELECT f.* FROM flagged f JOIN walk w ON w.symbol = f.symbol AND w.t = f."timestamp"
