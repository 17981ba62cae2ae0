WITH s AS (SELECT DISTINCT snapshot_at, id, status, amount, currency, updated_at FROM order_snapshots),
t AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev FROM (SELECT DISTINCT snapshot_at FROM s)),
n AS (SELECT s.*, t.prev FROM s JOIN t USING (snapshot_at) WHERE t.prev IS NOT NULL),
o AS (SELECT s.*, t.snapshot_at AS nxt FROM s JOIN t ON s.snapshot_at = t.prev),
j AS (
  SELECT coalesce(n.snapshot_at, o.nxt) AS snapshot_at, coalesce(n.id, o.id) AS id,
    CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE'
         WHEN n.status IS DISTINCT FROM o.status OR n.amount IS DISTINCT FROM o.amount
           OR n.currency IS DISTINCT FROM o.currency OR n.updated_at IS DISTINCT FROM o.updated_at THEN 'UPDATE' END AS operation,
    CASE WHEN o.id IS NOT NULL THEN json_object('id', o.id, 'status', o.status, 'amount', o.amount, 'currency', o.currency,
      'updated_at', strftime(o.updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) END AS before_data,
    CASE WHEN n.id IS NOT NULL THEN json_object('id', n.id, 'status', n.status, 'amount', n.amount, 'currency', n.currency,
      'updated_at', strftime(n.updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) END AS after_data
  FROM n FULL OUTER JOIN o ON n.snapshot_at = o.nxt AND n.id = o.id
)
SELECT snapshot_at, id, operation,
  CASE WHEN operation <> 'INSERT' THEN before_data END AS before_data,
  CASE WHEN operation <> 'DELETE' THEN after_data END AS after_data
FROM j WHERE operation IS NOT NULL
