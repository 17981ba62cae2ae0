SELECT id, event_id, table_name, operation, before_data, after_data, source_timestamp,
  row_number() OVER (ORDER BY source_timestamp, id) AS replay_order
FROM cdc_log
WHERE source_timestamp >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
  AND source_timestamp < TIMESTAMPTZ '2024-03-12 00:00:00+00'
  AND table_name IN ('shop_orders', 'account_profiles')
