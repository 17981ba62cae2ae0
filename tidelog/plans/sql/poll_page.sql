WITH q AS (
  SELECT id, updated_at FROM shop_orders WHERE updated_at > TIMESTAMPTZ '2024-03-15 00:00:00+00'
), b AS (
  SELECT max(updated_at) AS bound FROM (SELECT updated_at FROM q ORDER BY updated_at LIMIT 100)
)
SELECT id, updated_at FROM q WHERE updated_at <= (SELECT bound FROM b)
