WITH k AS (
  SELECT *, TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key,
    row_number() OVER (PARTITION BY table_name,
      TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT)
      ORDER BY source_timestamp DESC, id DESC) AS rn
  FROM cdc_log
)
SELECT table_name, row_key, id, event_id, connector, database_name, schema_name, operation, before_data, after_data,
  schema_version, source_timestamp, ingest_timestamp, published, published_at, created_at
FROM k WHERE rn = 1
