SELECT connector, table_name, max(source_timestamp) AS next_offset,
  regexp_replace(strftime(max(source_timestamp) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '\.?0+$', '') || 'Z' AS next_offset_text,
  count(*) AS n_events
FROM cdc_log GROUP BY ALL
