WITH cur AS (
  SELECT connector_id, arg_max(last_offset, commit_seq) AS last_offset FROM offset_commits GROUP BY connector_id
), p AS (
  SELECT c.connector_id, cur.last_offset,
    CASE WHEN regexp_full_match(cur.last_offset, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(replace(cur.last_offset, 'Z', '+00:00') AS TIMESTAMPTZ) END AS resume_from
  FROM capture_config c LEFT JOIN cur ON cur.connector_id = c.connector_id
)
SELECT connector_id, last_offset, resume_from, resume_from IS NULL AS from_start,
  coalesce(last_offset <> '' AND resume_from IS NULL, false) AS invalid
FROM p
