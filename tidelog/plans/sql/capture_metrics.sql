SELECT table_name,
  time_bucket(INTERVAL 1 HOUR, ingest_timestamp) AS window_start,
  time_bucket(INTERVAL 1 HOUR, ingest_timestamp) + INTERVAL 1 HOUR AS window_end,
  count(*) FILTER (WHERE operation = 'INSERT') AS n_insert,
  count(*) FILTER (WHERE operation = 'UPDATE') AS n_update,
  count(*) FILTER (WHERE operation = 'DELETE') AS n_delete,
  count(*) FILTER (WHERE operation = 'UPSERT') AS n_upsert,
  count(*) FILTER (WHERE NOT published) AS n_pending,
  avg(epoch_us(ingest_timestamp) - epoch_us(source_timestamp)) / 1e6 AS lag_avg_s,
  max(epoch_us(ingest_timestamp) - epoch_us(source_timestamp)) / 1e6 AS lag_max_s,
  avg(epoch_us(published_at) - epoch_us(created_at)) FILTER (WHERE published) / 1e6 AS publish_lag_avg_s
FROM cdc_log GROUP BY ALL
