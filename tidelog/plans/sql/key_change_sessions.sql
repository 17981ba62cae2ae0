WITH r AS (
  SELECT table_name, source_timestamp,
    TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key
  FROM cdc_log
), g AS (
  SELECT *, CASE WHEN lag(source_timestamp) OVER w IS NULL
                   OR source_timestamp - lag(source_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY table_name, row_key ORDER BY source_timestamp)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY table_name, row_key ORDER BY source_timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT table_name, row_key, min(source_timestamp) AS session_start,
  max(source_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_changes
FROM s GROUP BY table_name, row_key, sid
