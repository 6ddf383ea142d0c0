-- Page 1 (rows 501-1000) of stored 1m bars of the busiest symbol, 2026-10-13 to 2026-11-12 UTC.
WITH s AS (SELECT symbol FROM kline_store GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT id, k.symbol, "interval", epoch_ms(open_time) AS open_time, open_price, high_price, low_price, close_price, volume, vwap, trade_count
FROM kline_store k JOIN s ON k.symbol = s.symbol
WHERE "interval" = '1m' AND epoch_ms(open_time) BETWEEN 1791849600000 AND 1794441600000
ORDER BY open_time, id
LIMIT 500 OFFSET 500
