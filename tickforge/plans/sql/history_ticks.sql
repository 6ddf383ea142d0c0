-- Archived ticks of the busiest symbol on 2026-11-05 00:00-06:00 UTC, oldest first, capped at 10 000.
WITH s AS (SELECT symbol FROM tick_archive GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY "timestamp", length(trade_id), trade_id, price, quantity, is_buyer_maker) AS INTEGER) AS "rank",
       t.symbol, price, quantity, epoch_ms("timestamp") AS "timestamp", trade_id, is_buyer_maker = 1 AS is_buyer_maker
FROM tick_archive t JOIN s ON t.symbol = s.symbol
WHERE epoch_ms("timestamp") BETWEEN 1793836800000 AND 1793858400000
QUALIFY "rank" <= 10000
