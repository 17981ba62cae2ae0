WITH lat AS (
  SELECT a.destination, a.event_id,
    (epoch_us(max(a.published_at)) - epoch_us(any_value(l.created_at))) / 1e6 AS latency_s
  FROM delivery_acks a JOIN cdc_log l ON l.event_id = a.event_id
  GROUP BY a.destination, a.event_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY destination ORDER BY latency_s, event_id) AS rk,
         count(*) OVER (PARTITION BY destination) AS n
  FROM lat
)
SELECT destination, any_value(n) AS n_events,
  max(latency_s) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_s,
  max(latency_s) FILTER (WHERE rk = ceil(0.95 * n)) AS p95_s,
  max(latency_s) AS max_s
FROM ranked GROUP BY destination
