SELECT concept_name, harvested_at::DATE AS harvested_on, count(DISTINCT batch_name) AS batches, count(*) AS copies,
  count(*) FILTER (landed_at > harvested_at + INTERVAL 24 HOUR) AS late_copies,
  count(*) FILTER (title IS NULL OR coalesce(len(authorships), 0) = 0) AS unusable_copies
FROM (SELECT DISTINCT ON (batch_name, work_pos) * FROM landed_works)
GROUP BY ALL
