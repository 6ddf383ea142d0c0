-- CSV tick lines parsed into rows; headers, short lines and unparsable or non-finite numbers skipped.
WITH l AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM tick_csv_lines
  WHERE NOT (line_no = 1 AND contains(line, 'timestamp'))),
p AS (
  SELECT line_id, file_name, line_no, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_text,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trade_id,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS symbol,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pt,
         regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vt
  FROM l WHERE len(f) >= 5),
n AS (
  SELECT line_id, file_name, line_no, ts_text, trade_id, symbol, CAST(pt AS DOUBLE) AS price, CAST(vt AS DOUBLE) AS volume FROM p
  WHERE regexp_full_match(pt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(vt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
SELECT * FROM n WHERE isfinite(price) AND isfinite(volume)
