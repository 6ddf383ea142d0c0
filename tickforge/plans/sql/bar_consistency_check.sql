-- Keys where stored current bars and bars recomputed from the archive disagree or exist on one side only.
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
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1),
j AS (
  SELECT coalesce(n.symbol, c.symbol) AS symbol, coalesce(n."interval", c."interval") AS "interval",
         coalesce(n.open_time, c.open_time) AS open_time, n.symbol IS NOT NULL AS in_new, c.symbol IS NOT NULL AS in_store,
         concat_ws(',', CASE WHEN n."open" IS DISTINCT FROM c.open_price THEN 'open' END, CASE WHEN n."high" IS DISTINCT FROM c.high_price THEN 'high' END, CASE WHEN n."low" IS DISTINCT FROM c.low_price THEN 'low' END, CASE WHEN n."close" IS DISTINCT FROM c.close_price THEN 'close' END, CASE WHEN n."volume" IS DISTINCT FROM c.volume THEN 'volume' END, CASE WHEN n."vwap" IS DISTINCT FROM c.vwap THEN 'vwap' END, CASE WHEN n."trade_count" IS DISTINCT FROM c.trade_count THEN 'trade_count' END) AS mismatched
  FROM new n FULL OUTER JOIN cur c ON n.symbol = c.symbol AND n."interval" = c."interval" AND n.open_time = c.open_time)
SELECT symbol, "interval", open_time,
       CASE WHEN NOT in_store THEN 'missing_in_store' WHEN NOT in_new THEN 'missing_in_ticks' ELSE 'differs' END AS status,
       CASE WHEN in_store AND in_new THEN mismatched END AS mismatched
FROM j
WHERE NOT in_store OR NOT in_new OR mismatched <> ''
