WITH r AS (
  SELECT table_name, source_timestamp,
    TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key,
    time_bucket(INTERVAL 15 MINUTE, source_timestamp) AS b
  FROM cdc_log
), w AS (
  SELECT table_name, row_key, b - INTERVAL (k * 15) MINUTE AS window_start
  FROM r, range(0, 4) t(k)
)
SELECT table_name, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_events,
  count(DISTINCT row_key) AS n_keys
FROM w GROUP BY ALL
