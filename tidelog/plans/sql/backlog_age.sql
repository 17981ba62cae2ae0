SELECT connector, table_name,
  count(*) FILTER (WHERE NOT published) AS n_pending,
  min(created_at) FILTER (WHERE NOT published) AS oldest_pending,
  (epoch_us((SELECT max(created_at) FROM cdc_log)) - epoch_us(min(created_at) FILTER (WHERE NOT published))) / 1e6 AS age_s,
  min(id) FILTER (WHERE NOT published) AS first_pending_id
FROM cdc_log GROUP BY ALL
