SELECT id, updated_at FROM shop_orders
WHERE updated_at > TIMESTAMPTZ '2024-03-15 00:00:00+00'
