-- Per current 1h bar, sums of the current 5m and 1m bars of the same hour.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1),
h AS (SELECT symbol, open_time, CAST(volume AS DECIMAL(38,8)) AS volume_1h, trade_count AS count_1h FROM cur WHERE "interval" = '1h'),
s AS (SELECT symbol, epoch_ms(epoch_ms(open_time) - (((epoch_ms(open_time) % 3600000) + 3600000) % 3600000)) AS hour_start,
             "interval", volume, trade_count FROM cur WHERE "interval" IN ('5m', '1m'))
SELECT h.symbol, h.open_time, h.volume_1h,
       CAST(coalesce(sum(s.volume) FILTER (WHERE s."interval" = '5m'), 0) AS DECIMAL(38,8)) AS volume_5m,
       CAST(coalesce(sum(s.volume) FILTER (WHERE s."interval" = '1m'), 0) AS DECIMAL(38,8)) AS volume_1m,
       h.count_1h,
       CAST(coalesce(sum(s.trade_count) FILTER (WHERE s."interval" = '5m'), 0) AS BIGINT) AS count_5m,
       CAST(coalesce(sum(s.trade_count) FILTER (WHERE s."interval" = '1m'), 0) AS BIGINT) AS count_1m,
       count(s.symbol) FILTER (WHERE s."interval" = '5m') AS bars_5m,
       count(s.symbol) FILTER (WHERE s."interval" = '1m') AS bars_1m,
       (h.volume_1h = CAST(coalesce(sum(s.volume) FILTER (WHERE s."interval" = '5m'), 0) AS DECIMAL(38,8))
        AND CAST(coalesce(sum(s.volume) FILTER (WHERE s."interval" = '5m'), 0) AS DECIMAL(38,8)) = CAST(coalesce(sum(s.volume) FILTER (WHERE s."interval" = '1m'), 0) AS DECIMAL(38,8))
        AND h.count_1h = coalesce(sum(s.trade_count) FILTER (WHERE s."interval" = '5m'), 0)
        AND coalesce(sum(s.trade_count) FILTER (WHERE s."interval" = '5m'), 0) = coalesce(sum(s.trade_count) FILTER (WHERE s."interval" = '1m'), 0)) AS complete
FROM h LEFT JOIN s ON s.symbol = h.symbol AND s.hour_start = h.open_time
GROUP BY h.symbol, h.open_time, h.volume_1h, h.count_1h
