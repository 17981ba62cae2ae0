WITH m AS (
  SELECT event_id, max(published_at) AS mark FROM delivery_acks WHERE destination = 'kafka:cdc-events' GROUP BY event_id
)
SELECT l.id, l.event_id, l.published OR m.mark IS NOT NULL AS published,
  CASE WHEN l.published_at IS NULL THEN m.mark WHEN m.mark IS NULL THEN l.published_at
       ELSE greatest(l.published_at, m.mark) END AS published_at
FROM cdc_log l LEFT JOIN m ON m.event_id = l.event_id
