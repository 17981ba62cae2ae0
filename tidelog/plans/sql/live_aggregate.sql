WITH k AS (
  SELECT *, TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key
  FROM cdc_log WHERE table_name = 'shop_orders'
), last AS (
  SELECT row_key, arg_max({'operation': operation, 'image': after_data}, (source_timestamp, id)) AS l
  FROM k GROUP BY row_key
), live AS (
  SELECT json_extract_string(l.image, '$.status') AS status,
         TRY_CAST(json_extract_string(l.image, '$.amount') AS DECIMAL(38, 2)) AS amount
  FROM last WHERE l.operation <> 'DELETE' AND l.image IS NOT NULL
)
SELECT status, count(*) AS n_rows, count(amount) AS n_amount,
  CAST(sum(amount) AS DECIMAL(38, 2)) AS total_amount,
  CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
FROM live GROUP BY status
