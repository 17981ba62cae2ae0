WITH v AS (
  SELECT id, source_timestamp, operation, after_data,
    TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key,
    operation = 'DELETE' OR coalesce(json_extract_string(after_data, '$.is_deleted') = 'true', false) AS tomb
  FROM cdc_log WHERE table_name = 'account_profiles'
), p AS (
  SELECT *, lag(tomb) OVER w AS prev_tomb, lag(after_data) OVER w AS prev_after
  FROM v WINDOW w AS (PARTITION BY row_key ORDER BY source_timestamp, id)
), c AS (
  SELECT *, coalesce(NOT prev_tomb, false) AS prev_live,
    CASE WHEN NOT tomb AND coalesce(NOT prev_tomb, false) THEN 'UPDATE'
         WHEN NOT tomb THEN 'INSERT'
         WHEN coalesce(NOT prev_tomb, false) THEN 'DELETE' END AS op
  FROM p
)
SELECT id, row_key, op AS operation,
  CASE WHEN prev_live THEN prev_after END AS before_data,
  CASE WHEN op <> 'DELETE' THEN after_data END AS after_data
FROM c WHERE op IS NOT NULL
