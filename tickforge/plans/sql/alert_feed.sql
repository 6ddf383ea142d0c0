-- Newest 100 stored LARGE_ORDER alerts with display text, ages relative to 2026-11-12 00:00 UTC.
WITH top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY "timestamp" DESC, alert_id) AS INTEGER) AS "rank"
  FROM alert_history WHERE alert_type = 'LARGE_ORDER'
  QUALIFY "rank" <= 100),
t AS (SELECT *, CAST(amount AS DOUBLE) AS v, (1794441600000 - "timestamp") // 1000 AS s FROM top)
SELECT "rank", alert_id, alert_type, symbol, "timestamp", severity, amount,
       CASE WHEN v > 1000000 THEN printf('%.2fM', v / 1000000) WHEN v > 1000 THEN printf('%.2fK', v / 1000)
            ELSE printf('%.2f', v) END AS amount_text,
       CASE WHEN s < 60 THEN CAST(s AS VARCHAR) || 's ago' WHEN s // 60 < 60 THEN CAST(s // 60 AS VARCHAR) || 'm ago'
            ELSE strftime(epoch_ms("timestamp"), '%H:%M') || ' (U)' END AS age_text
FROM t
