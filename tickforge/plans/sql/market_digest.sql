-- Per symbol, the digest text of its last 30 current 1m bars, oldest first.
WITH cur AS (
  SELECT * FROM kline_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY id DESC) = 1),
last30 AS (
  SELECT * FROM cur WHERE "interval" = '1m'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) <= 30)
SELECT symbol, CAST(count(*) AS INTEGER) AS bars,
       string_agg('Time: ' || strftime(open_time, '%Y-%m-%dT%H:%M:%S.%g') || 'Z, Close: ' || CAST(close_price AS VARCHAR)
                  || ', Vol: ' || CAST(volume AS VARCHAR) || ', VWAP: ' || coalesce(CAST(vwap AS VARCHAR), 'N/A'),
                  chr(10) ORDER BY open_time) AS digest
FROM last30 GROUP BY symbol
