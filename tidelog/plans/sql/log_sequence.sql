SELECT event_id, row_number() OVER (ORDER BY ingest_timestamp, source_timestamp, event_id) AS seq FROM cdc_log
