SELECT id, reason, updated_at FROM (
  SELECT id, updated_at,
    CASE WHEN updated_at IS NULL THEN 'null_watermark'
         WHEN updated_at > TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'future'
         WHEN updated_at < created_at THEN 'before_created' END AS reason
  FROM shop_orders)
WHERE reason IS NOT NULL
