WITH r AS (
  SELECT table_name, id, event_id, operation, after_data, source_timestamp,
    TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key
  FROM cdc_log
), p AS (
  SELECT *, lag(source_timestamp) OVER w AS pts, lag(operation) OVER w AS pop, lag(json(after_data)) OVER w AS pimg
  FROM r WINDOW w AS (PARTITION BY table_name, row_key ORDER BY source_timestamp, id)
), kept AS (
  SELECT * FROM p
  WHERE NOT (coalesce(pts = source_timestamp, false) AND coalesce(pop = operation, false)
             AND ((pimg IS NULL AND after_data IS NULL AND pts IS NOT NULL) OR coalesce(pimg = json(after_data), false)))
), n AS (
  SELECT *, lead(source_timestamp) OVER (PARTITION BY table_name, row_key ORDER BY source_timestamp, id) AS valid_to
  FROM kept
)
SELECT table_name, row_key,
  CAST(row_number() OVER (PARTITION BY table_name, row_key ORDER BY source_timestamp, id) AS INTEGER) AS version_no,
  source_timestamp AS valid_from, valid_to, after_data AS image, valid_to IS NULL AS is_current, event_id
FROM n WHERE operation <> 'DELETE' AND after_data IS NOT NULL
