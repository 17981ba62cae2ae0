WITH r AS (
  SELECT table_name, source_timestamp, id, list_sort(json_keys(after_data)) AS columns
  FROM cdc_log WHERE after_data IS NOT NULL
), g AS (
  SELECT table_name, columns, min((source_timestamp, id)) AS first, count(*) AS n_events FROM r GROUP BY ALL
), v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY first) AS INTEGER) AS version,
    lag(columns) OVER (PARTITION BY table_name ORDER BY first) AS prev
  FROM g
)
SELECT table_name, version, columns,
  CASE WHEN prev IS NULL THEN [] ELSE list_sort(list_filter(columns, lambda x: NOT list_contains(prev, x))) END AS added,
  CASE WHEN prev IS NULL THEN [] ELSE list_sort(list_filter(prev, lambda x: NOT list_contains(columns, x))) END AS dropped,
  first[1] AS first_seen, n_events
FROM v
