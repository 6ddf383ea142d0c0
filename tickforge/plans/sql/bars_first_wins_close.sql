-- One-minute bars where, among ticks at the latest time, the first in tick order sets close.
WITH k AS (
  SELECT symbol, price, quantity, trade_id, is_buyer_maker, epoch_ms("timestamp") AS ts_ms
  FROM (SELECT DISTINCT * FROM tick_archive))
SELECT symbol, epoch_ms(ts_ms - (((ts_ms % 60000) + 60000) % 60000)) AS open_time,
       arg_min(price, (ts_ms, length(trade_id), trade_id, price, quantity, is_buyer_maker)) AS "open", max(price) AS high, min(price) AS low,
       arg_min(price, (-ts_ms, length(trade_id), trade_id, price, quantity, is_buyer_maker)) AS "close",
       CAST(sum(quantity) AS DECIMAL(38,8)) AS volume
FROM k
GROUP BY symbol, ts_ms - (((ts_ms % 60000) + 60000) % 60000)
