WITH steps AS (
  SELECT concept_name, batch_name,
    lag(batch_name) OVER (PARTITION BY concept_name ORDER BY min(harvested_at), batch_name) AS earlier_batch
  FROM landed_works
  GROUP BY concept_name, batch_name
  QUALIFY earlier_batch IS NOT NULL
), positions AS (
  SELECT s.concept_name, s.batch_name, id AS work_id,
    min(work_pos) FILTER (w.batch_name = s.earlier_batch) AS old_pos,
    min(work_pos) FILTER (w.batch_name = s.batch_name) AS new_pos
  FROM steps s
  JOIN landed_works w ON w.concept_name = s.concept_name AND w.batch_name IN (s.batch_name, s.earlier_batch)
  WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT *,
  CASE
    WHEN old_pos IS NULL THEN 'entered' WHEN new_pos IS NULL THEN 'left'
    WHEN new_pos < old_pos THEN 'up' WHEN new_pos > old_pos THEN 'down' ELSE 'same'
  END AS move
FROM positions
