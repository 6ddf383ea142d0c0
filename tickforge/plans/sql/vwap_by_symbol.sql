-- Whole-period volume, turnover and VWAP per symbol over the distinct archive rows.
WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, CAST(sum(quantity) AS DECIMAL(38,8)) AS total_volume,
       CAST(sum(CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8))) AS DECIMAL(38,16)) AS turnover,
       CASE WHEN sum(quantity) = 0 THEN CAST(arg_min(price, (ts_ms, length(trade_id), trade_id, price, quantity, is_buyer_maker)) AS DECIMAL(38,8))
       ELSE CAST(((2 * replace(CAST(CAST(sum(CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8))) AS DECIMAL(38,16)) AS VARCHAR), '.', '')::HUGEINT
                   + replace(CAST(CAST(sum(quantity) AS DECIMAL(38,8)) AS VARCHAR), '.', '')::HUGEINT)
                  // (2 * replace(CAST(CAST(sum(quantity) AS DECIMAL(38,8)) AS VARCHAR), '.', '')::HUGEINT)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(18,8)) END AS vwap,
       count(*) AS ticks
FROM k
GROUP BY symbol
HAVING sum(quantity) > 0
