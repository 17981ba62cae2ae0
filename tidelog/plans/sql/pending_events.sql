SELECT id, event_id, table_name, operation, source_timestamp
FROM cdc_log l
WHERE NOT published AND NOT EXISTS (
  SELECT 1 FROM delivery_acks a WHERE a.event_id = l.event_id AND a.destination = 'kafka:cdc-events')
ORDER BY id LIMIT 50
