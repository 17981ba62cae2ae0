SELECT id, table_name, source_timestamp, watermark_before,
  (epoch_us(watermark_before) - epoch_us(source_timestamp)) / 1e6 AS lateness_s
FROM (
  SELECT id, table_name, source_timestamp,
    max(source_timestamp) OVER (PARTITION BY table_name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before
  FROM cdc_log)
WHERE source_timestamp < watermark_before
