-- Push envelopes with the latest alert of each dashboard symbol.
WITH pushed AS (SELECT DISTINCT symbol FROM symbol_list WHERE push_enabled),
latest AS (
  SELECT a.* FROM alert_history a JOIN pushed p ON p.symbol = a.symbol
  QUALIFY row_number() OVER (PARTITION BY a.symbol ORDER BY "timestamp" DESC, alert_id DESC) = 1)
SELECT symbol, alert_id, '{"type":"alert","symbol":' || to_json(symbol) || ',"data":' || '{"alertId":' || to_json(alert_id) || ',"alertType":' || to_json(alert_type) || ',"symbol":' || to_json(symbol) || ',"timestamp":' || CAST("timestamp" AS VARCHAR) || ',"severity":' || to_json(severity) || ',"price":' || coalesce(CAST(price AS VARCHAR), 'null') || ',"quantity":' || coalesce(CAST(quantity AS VARCHAR), 'null') || ',"amount":' || coalesce(CAST(amount AS VARCHAR), 'null') || '}' || '}' AS message
FROM latest
