WITH marks AS (
  SELECT event_id, destination, count(*) AS n_marks, min(published_at) AS first_mark, max(published_at) AS last_mark
  FROM delivery_acks GROUP BY ALL
), unmarked AS (
  SELECT l.event_id, 'kafka:cdc-events' AS destination, 0::BIGINT AS n_marks,
         NULL::TIMESTAMPTZ AS first_mark, NULL::TIMESTAMPTZ AS last_mark
  FROM cdc_log l
  WHERE l.published AND NOT EXISTS (
    SELECT 1 FROM marks m WHERE m.event_id = l.event_id AND m.destination = 'kafka:cdc-events')
), r AS (SELECT * FROM marks UNION ALL SELECT * FROM unmarked)
SELECT r.event_id, r.destination, r.n_marks, r.first_mark, r.last_mark,
  l.event_id IS NOT NULL AS in_log, l.published AS log_published,
  CASE WHEN r.destination = 'kafka:cdc-events' THEN
    (l.event_id IS NULL) OR NOT coalesce(l.published, false) OR (l.published_at IS DISTINCT FROM r.last_mark)
  ELSE false END AS mismatch
FROM r LEFT JOIN cdc_log l ON l.event_id = r.event_id
