WITH a AS (
  SELECT source_timestamp AS ts, id, event_id, operation, after_data,
    TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS account
  FROM cdc_log WHERE table_name = 'account_profiles'
), o AS (
  SELECT id, source_timestamp, TRY_CAST(json_extract_string(after_data, '$.id') AS BIGINT) AS order_id,
    TRY_CAST(json_extract_string(after_data, '$.customer_id') AS BIGINT) AS customer_id
  FROM cdc_log WHERE table_name = 'shop_orders' AND after_data IS NOT NULL
), last AS (
  SELECT o.id, arg_max({'event_id': event_id, 'operation': operation, 'image': after_data}, (a.ts, a.id)) AS l
  FROM o JOIN a ON a.account = o.customer_id AND a.ts <= o.source_timestamp GROUP BY o.id
)
SELECT o.id, order_id, customer_id, source_timestamp,
  CASE WHEN l.operation <> 'DELETE' AND l.image IS NOT NULL THEN l.event_id END AS account_event_id,
  CASE WHEN l.operation <> 'DELETE' THEN json_extract_string(l.image, '$.email') END AS email,
  CASE WHEN l.operation <> 'DELETE' THEN json_extract_string(l.image, '$.tier') END AS tier
FROM o LEFT JOIN last USING (id)
