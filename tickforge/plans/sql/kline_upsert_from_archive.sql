-- Bars recomputed from the archive (1m, 5m, 1h, 1d) upserted into the current bar store by key.
WITH new AS (
  SELECT * FROM (WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, '1m' AS "interval",
       epoch_ms(ts_ms - (((ts_ms % 60000) + 60000) % 60000)) AS open_time,
       epoch_ms(ts_ms - (((ts_ms % 60000) + 60000) % 60000) + 60000 - 1) AS close_time,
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
GROUP BY symbol, ts_ms - (((ts_ms % 60000) + 60000) % 60000))
  UNION ALL
  SELECT * FROM (WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, '5m' AS "interval",
       epoch_ms(ts_ms - (((ts_ms % 300000) + 300000) % 300000)) AS open_time,
       epoch_ms(ts_ms - (((ts_ms % 300000) + 300000) % 300000) + 300000 - 1) AS close_time,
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
GROUP BY symbol, ts_ms - (((ts_ms % 300000) + 300000) % 300000))
  UNION ALL
  SELECT * FROM (WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, '1h' AS "interval",
       epoch_ms(ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) AS open_time,
       epoch_ms(ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) + 3600000 - 1) AS close_time,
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
GROUP BY symbol, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000))
  UNION ALL
  SELECT * FROM (WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, '1d' AS "interval",
       epoch_ms(ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) AS open_time,
       epoch_ms(ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000) + 86400000 - 1) AS close_time,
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
GROUP BY symbol, ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000))),
cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1)
SELECT symbol, "interval", open_time, "open" AS open_price, high AS high_price, low AS low_price, "close" AS close_price,
       volume, vwap, trade_count, 'ticks' AS source
FROM new
UNION ALL
SELECT c.symbol, c."interval", c.open_time, c.open_price, c.high_price, c.low_price, c.close_price,
       CAST(c.volume AS DECIMAL(38,8)), CAST(c.vwap AS DECIMAL(38,8)), c.trade_count, 'store' AS source
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = c.symbol AND n."interval" = c."interval" AND n.open_time = c.open_time)
