-- Most recent stored alert per symbol, ties to the greatest alert id.
SELECT symbol, 'alert:' || symbol || ':latest' AS store_key, alert_id, alert_type, "timestamp", severity, price, quantity, amount
FROM alert_history
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, alert_id DESC) = 1
