SELECT event_id,
  struct_pack(connector := connector, database := database_name, schema := schema_name, "table" := table_name,
              ts := source_timestamp) AS source,
  operation, before_data AS "before", after_data AS "after", schema_version, ingest_timestamp AS "timestamp"
FROM cdc_log
