WITH t AS (SELECT DISTINCT table_name, ingest_timestamp FROM cdc_log),
p AS (SELECT table_name, lag(ingest_timestamp) OVER (PARTITION BY table_name ORDER BY ingest_timestamp) AS gap_start,
             ingest_timestamp AS gap_end FROM t)
SELECT table_name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 900
