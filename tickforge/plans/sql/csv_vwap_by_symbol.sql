-- Total volume and VWAP per symbol from CSV tick lines (double arithmetic).
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM tick_csv_lines
  WHERE NOT (line_no = 1 AND contains(line, 'timestamp'))),
p AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS symbol,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pt,
         regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vt
  FROM l WHERE len(f) >= 5),
n AS (
  SELECT symbol, CAST(pt AS DOUBLE) AS price, CAST(vt AS DOUBLE) AS volume FROM p
  WHERE regexp_full_match(pt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(vt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
SELECT symbol, sum(volume) AS total_volume, sum(price * volume) / sum(volume) AS vwap, count(*) AS ticks
FROM n
WHERE isfinite(price) AND isfinite(volume)
GROUP BY symbol
HAVING sum(volume) > 0
