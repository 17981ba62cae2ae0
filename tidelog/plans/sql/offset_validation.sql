WITH p AS (
  SELECT commit_seq, connector_id, last_offset,
    CASE WHEN regexp_full_match(last_offset, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(replace(last_offset, 'Z', '+00:00') AS TIMESTAMPTZ) END AS offset_ts
  FROM offset_commits
), s AS (
  SELECT *,
    CASE WHEN last_offset = '' THEN 'empty' WHEN offset_ts IS NOT NULL THEN 'valid' ELSE 'invalid' END AS status,
    max(offset_ts) OVER (PARTITION BY connector_id ORDER BY commit_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM p
)
SELECT commit_seq, connector_id, status, offset_ts, coalesce(offset_ts < best, false) AS regressed FROM s
