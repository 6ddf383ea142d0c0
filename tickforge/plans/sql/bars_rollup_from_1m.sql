-- Current stored 1m bars rolled up to 15-minute buckets.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1),
b AS (SELECT *, epoch_ms(open_time) AS t, epoch_ms(open_time) - (((epoch_ms(open_time) % 900000) + 900000) % 900000) AS bucket
      FROM cur WHERE "interval" = '1m')
SELECT symbol, '15m' AS "interval", epoch_ms(bucket) AS open_time,
       arg_min(open_price, t) AS "open", max(high_price) AS high, min(low_price) AS low,
       arg_max(close_price, t) AS "close", CAST(sum(volume) AS DECIMAL(38,8)) AS volume,
       CASE WHEN sum(volume) = 0 THEN CAST(arg_min(open_price, t) AS DECIMAL(38,8))
       ELSE CAST(((2 * replace(CAST(CAST(sum(CAST(vwap AS DECIMAL(38,8)) * CAST(volume AS DECIMAL(38,8))) AS DECIMAL(38,16)) AS VARCHAR), '.', '')::HUGEINT
                   + replace(CAST(CAST(sum(volume) AS DECIMAL(38,8)) AS VARCHAR), '.', '')::HUGEINT)
                  // (2 * replace(CAST(CAST(sum(volume) AS DECIMAL(38,8)) AS VARCHAR), '.', '')::HUGEINT)) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(18,8)) END AS vwap,
       sum(trade_count) AS trade_count, count(*) AS bars
FROM b
GROUP BY symbol, bucket
