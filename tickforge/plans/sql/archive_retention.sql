-- Archive rows that survive a 7-day retention at 2026-11-12 00:00 UTC.
SELECT symbol, price, quantity, "timestamp", trade_id, is_buyer_maker
FROM tick_archive
WHERE (epoch_ms("timestamp") // 1000) * 1000 + 7 * 86400000 > 1794441600000
