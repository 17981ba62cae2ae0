WITH r AS (
  SELECT *, TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key
  FROM cdc_log
)
SELECT min(id) AS first_id, table_name, row_key, source_timestamp, operation, count(*) AS n_events,
  list(event_id ORDER BY id) AS event_ids
FROM r GROUP BY table_name, row_key, source_timestamp, operation, json(after_data)
HAVING count(*) >= 2
