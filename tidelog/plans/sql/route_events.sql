SELECT DISTINCT l.id, l.event_id, s.destination
FROM cdc_log l
JOIN (SELECT connector, table_name, unnest(sinks) AS destination FROM capture_config WHERE enabled) s
  ON s.connector = l.connector AND s.table_name = l.table_name
WHERE s.destination IS NOT NULL
