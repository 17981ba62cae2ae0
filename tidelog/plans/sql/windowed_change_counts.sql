SELECT table_name, operation, time_bucket(INTERVAL 5 MINUTE, source_timestamp) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, source_timestamp) + INTERVAL 5 MINUTE AS window_end, count(*) AS n_events
FROM cdc_log GROUP BY ALL
