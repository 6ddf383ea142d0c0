-- 15m OHLCV bars with VWAP per symbol from the distinct rows of the tick archive.
WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, '15m' AS "interval",
       epoch_ms(ts_ms - (((ts_ms % 900000) + 900000) % 900000)) AS open_time,
       epoch_ms(ts_ms - (((ts_ms % 900000) + 900000) % 900000) + 900000 - 1) AS close_time,
       arg_min(price, (ts_ms, length(trade_id), trade_id, price, quantity, is_buyer_maker)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (ts_ms, length(trade_id), trade_id, price, quantity, is_buyer_maker)) AS "close",
       CAST(sum(quantity) AS DECIMAL(38,8)) AS volume,
       CASE WHEN sum(quantity) = 0 THEN CAST(arg_min(price, (ts_ms, length(trade_id), trade_id, price, quantity, is_buyer_maker)) AS DECIMAL(38,8))
       ELSE CAST(((2 * replace(CAST(CAST(sum(CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8))) AS DECIMAL(38,16)) AS VARCHAR), '.', '')::HUGEINT
                   + replace(CAST(CAST(sum(quantity) AS DECIMAL(38,8)) AS VARCHAR), '.', '')::HUGEINT)
                  // (2 * replace(CAST(CAST(sum(quantity) AS DECIMAL(38,8)) AS VARCHAR), '.', '')::HUGEINT)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(18,8)) END AS vwap,
       count(*) AS trade_count
FROM k
GROUP BY symbol, ts_ms - (((ts_ms % 900000) + 900000) % 900000)
