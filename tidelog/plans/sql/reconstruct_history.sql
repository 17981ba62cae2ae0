SELECT event_id,
  TRY_CAST(json_extract_string(after_data, '$.id') AS BIGINT) AS order_id,
  TRY_CAST(json_extract_string(after_data, '$.customer_id') AS BIGINT) AS customer_id,
  json_extract_string(after_data, '$.status') AS status,
  TRY_CAST(json_extract_string(after_data, '$.amount') AS DECIMAL(12, 2)) AS amount,
  json_extract_string(after_data, '$.note') AS note,
  TRY_CAST(replace(json_extract_string(after_data, '$.updated_at'), 'Z', '+00:00') AS TIMESTAMPTZ) AS updated_at
FROM cdc_log WHERE table_name = 'shop_orders' AND after_data IS NOT NULL
