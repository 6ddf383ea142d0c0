-- First arrival per (symbol, trade_id) of the valid ticks.
WITH parsed AS (
  SELECT msg_id, received_at, msg_key, payload,
         json_valid(payload) AS ok_json,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS top_type,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.s') END AS s_t, CASE WHEN json_valid(payload) THEN json_type(payload, '$.p') END AS p_t, CASE WHEN json_valid(payload) THEN json_type(payload, '$.q') END AS q_t,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.T') END AS t_t, CASE WHEN json_valid(payload) THEN json_type(payload, '$.a') END AS a_t, CASE WHEN json_valid(payload) THEN json_type(payload, '$.m') END AS m_t,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.s') END AS s_v, CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.p') END AS p_v,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.q') END AS q_v, CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.T') END AS t_v,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.a') END AS a_v, CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.m') END AS m_v
  FROM trade_messages),
typed AS (
  SELECT *,
    CASE WHEN s_t = 'VARCHAR' AND length(regexp_replace(s_v, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 THEN regexp_replace(s_v, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS symbol,
    CASE WHEN p_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND lower(trim(p_v)) NOT IN ('nan', 'inf', '-inf', 'infinity', '-infinity', '+infinity', '+inf', '+nan', '-nan')
         THEN TRY_CAST(trim(p_v) AS DECIMAL(18,8)) END AS p_d,
    CASE WHEN q_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND lower(trim(q_v)) NOT IN ('nan', 'inf', '-inf', 'infinity', '-infinity', '+infinity', '+inf', '+nan', '-nan')
         THEN TRY_CAST(trim(q_v) AS DECIMAL(18,8)) END AS q_d,
    CASE WHEN t_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t_v AS BIGINT)
         WHEN t_t = 'VARCHAR' AND regexp_full_match(regexp_replace(t_v, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(t_v, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS ts_raw,
    CASE WHEN a_t = 'VARCHAR' THEN regexp_replace(a_v, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN a_t IN ('BIGINT', 'UBIGINT') THEN a_v END AS tid_raw,
    CASE WHEN m_t = 'BOOLEAN' THEN m_v = 'true' END AS flag
  FROM parsed),
checked AS (
  SELECT *,
    CASE WHEN p_d > 0 THEN p_d END AS price, CASE WHEN q_d > 0 THEN q_d END AS quantity,
    CASE WHEN ts_raw > 0 AND ts_raw <= 9223372036854775 THEN ts_raw END AS ts_ms,
    CASE WHEN length(tid_raw) > 0 THEN tid_raw END AS trade_id,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT ok_json THEN 'not_json'
         WHEN top_type <> 'OBJECT' THEN 'not_object'
         WHEN s_t IS NULL OR p_t IS NULL OR q_t IS NULL OR t_t IS NULL OR a_t IS NULL OR m_t IS NULL THEN 'missing_field'
         WHEN symbol IS NULL THEN 'bad_symbol'
         WHEN NOT coalesce(p_d > 0, false) THEN 'bad_price'
         WHEN NOT coalesce(q_d > 0, false) THEN 'bad_quantity'
         WHEN NOT coalesce(ts_raw > 0 AND ts_raw <= 9223372036854775, false) THEN 'bad_timestamp'
         WHEN NOT coalesce(length(tid_raw) > 0, false) THEN 'bad_trade_id'
         WHEN flag IS NULL THEN 'bad_flag' END AS reason
  FROM typed),
valid AS (
  SELECT msg_id, received_at, symbol, price, quantity, ts_ms, epoch_ms(ts_ms) AS event_time, trade_id,
         flag AS is_buyer_maker, CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8)) AS amount
  FROM checked WHERE reason IS NULL),
dedup AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at, msg_id) = 1)
SELECT * FROM dedup
