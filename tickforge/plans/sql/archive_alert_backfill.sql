-- Large-order and flash-crash alerts re-run over the distinct rows of the tick archive.
WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms,
         CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8)) AS amount
  FROM (SELECT DISTINCT * FROM tick_archive)),
framed AS (
  SELECT *,
    min(price) OVER (PARTITION BY symbol ORDER BY ts_ms RANGE BETWEEN 10000 PRECEDING AND 1 PRECEDING) AS e_min,
    max(price) OVER (PARTITION BY symbol ORDER BY ts_ms RANGE BETWEEN 10000 PRECEDING AND 1 PRECEDING) AS e_max,
    count(*) OVER (PARTITION BY symbol ORDER BY ts_ms RANGE BETWEEN 10000 PRECEDING AND 1 PRECEDING) AS e_n,
    min(price) OVER (PARTITION BY symbol, ts_ms ORDER BY length(trade_id), trade_id, price, quantity, is_buyer_maker ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_min,
    max(price) OVER (PARTITION BY symbol, ts_ms ORDER BY length(trade_id), trade_id, price, quantity, is_buyer_maker ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_max,
    count(*) OVER (PARTITION BY symbol, ts_ms ORDER BY length(trade_id), trade_id, price, quantity, is_buyer_maker ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_n
  FROM k),
rated AS (
  SELECT *, least(coalesce(e_min, s_min), s_min) AS frame_min, greatest(coalesce(e_max, s_max), s_max) AS frame_max,
         e_n + s_n AS frame_n FROM framed),
hits AS (
  SELECT 'FLASH_CRASH' AS alert_type, symbol, trade_id, ts_ms AS "timestamp", 'CRITICAL' AS severity, price, quantity, amount,
         CAST(((2 * 100000000 * (CAST(CAST(frame_max AS DECIMAL(38,8)) * 100000000 AS HUGEINT) - CAST(CAST(frame_min AS DECIMAL(38,8)) * 100000000 AS HUGEINT))
               + CAST(CAST(frame_min AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(frame_min AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(38,0))
       * CAST(0.00000001 AS DECIMAL(18,8)) AS change_rate
  FROM rated WHERE frame_n >= 2 AND frame_min > 0 AND CAST(((2 * 100000000 * (CAST(CAST(frame_max AS DECIMAL(38,8)) * 100000000 AS HUGEINT) - CAST(CAST(frame_min AS DECIMAL(38,8)) * 100000000 AS HUGEINT))
               + CAST(CAST(frame_min AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(frame_min AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(38,0))
       * CAST(0.00000001 AS DECIMAL(18,8)) > 0.02
  UNION ALL
  SELECT 'LARGE_ORDER', symbol, trade_id, ts_ms, 'HIGH', price, quantity, amount, CAST(NULL AS DECIMAL(38,8))
  FROM k WHERE amount > 50000)
SELECT * FROM hits
QUALIFY row_number() OVER (PARTITION BY alert_type, symbol, trade_id, "timestamp" ORDER BY price, quantity, amount) = 1
