-- Stored alerts per UTC minute and type.
SELECT epoch_ms("timestamp" - ((("timestamp" % 60000) + 60000) % 60000)) AS minute_start, alert_type, count(*) AS alerts
FROM alert_history
GROUP BY 1, 2
