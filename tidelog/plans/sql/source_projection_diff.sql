WITH k AS (
  SELECT *, TRY_CAST(coalesce(json_extract_string(after_data, '$.id'), json_extract_string(before_data, '$.id')) AS BIGINT) AS row_key
  FROM cdc_log WHERE table_name = 'account_profiles'
), last AS (
  SELECT row_key, arg_max({'operation': operation, 'image': after_data}, (source_timestamp, id)) AS l
  FROM k GROUP BY row_key
), m AS (
  SELECT row_key AS id,
    json_extract_string(l.image, '$.display_name') AS display_name,
    json_extract_string(l.image, '$.email') AS email,
    json_extract_string(l.image, '$.is_deleted') AS is_deleted,
    json_extract_string(l.image, '$.tier') AS tier
  FROM last WHERE l.operation <> 'DELETE' AND l.image IS NOT NULL
), s AS (
  SELECT id, display_name, email, CAST(is_deleted AS VARCHAR) AS is_deleted, tier FROM account_profiles
), j AS (
  SELECT coalesce(s.id, m.id) AS id, s.id IS NOT NULL AS in_s, m.id IS NOT NULL AS in_m,
    list_filter(['display_name', 'email', 'is_deleted', 'tier'], lambda f:
      (f = 'display_name' AND s.display_name IS DISTINCT FROM m.display_name)
      OR (f = 'email' AND s.email IS DISTINCT FROM m.email)
      OR (f = 'is_deleted' AND s.is_deleted IS DISTINCT FROM m.is_deleted)
      OR (f = 'tier' AND s.tier IS DISTINCT FROM m.tier)) AS d
  FROM s FULL OUTER JOIN m ON s.id = m.id
)
SELECT id,
  CASE WHEN NOT in_m THEN 'missing_in_log' WHEN NOT in_s THEN 'missing_in_source'
       WHEN len(d) > 0 THEN 'differs' ELSE 'in_sync' END AS state,
  CASE WHEN in_m AND in_s AND len(d) > 0 THEN d ELSE []::VARCHAR[] END AS differing
FROM j
