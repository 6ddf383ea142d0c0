-- Greatest-id row per (symbol, interval, open_time) of the bar store.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1)
SELECT id, symbol, "interval", open_time, open_price, high_price, low_price, close_price, volume, vwap, trade_count
FROM cur
