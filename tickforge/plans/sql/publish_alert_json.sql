-- Every stored alert as a compact JSON message of the alerts topic.
SELECT alert_id, 'alerts' AS topic, '{"alertId":' || to_json(alert_id) || ',"alertType":' || to_json(alert_type) || ',"symbol":' || to_json(symbol) || ',"timestamp":' || CAST("timestamp" AS VARCHAR) || ',"severity":' || to_json(severity) || ',"price":' || coalesce(CAST(price AS VARCHAR), 'null') || ',"quantity":' || coalesce(CAST(quantity AS VARCHAR), 'null') || ',"amount":' || coalesce(CAST(amount AS VARCHAR), 'null') || '}' AS "value"
FROM alert_history
