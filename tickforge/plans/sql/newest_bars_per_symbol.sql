-- Newest 501 current 1m bars of every symbol.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS INTEGER) AS "rank",
       open_time, open_price, high_price, low_price, close_price, volume, vwap, trade_count
FROM cur WHERE "interval" = '1m'
QUALIFY "rank" <= 501
