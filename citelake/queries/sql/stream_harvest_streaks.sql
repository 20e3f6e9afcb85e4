WITH marked AS (
  SELECT *,
    harvested_at > lag(harvested_at) OVER (PARTITION BY concept_name ORDER BY harvested_at) + INTERVAL 36 HOUR AS pause
  FROM (SELECT DISTINCT concept_name, harvested_at, batch_name, work_pos FROM landed_works)
), numbered AS (
  SELECT *, count(*) FILTER (pause) OVER (PARTITION BY concept_name ORDER BY harvested_at) AS streak FROM marked
)
SELECT concept_name, min(harvested_at) AS started_at, max(harvested_at) AS ended_at,
  count(DISTINCT batch_name) AS batches, count(*) AS copies
FROM numbered
GROUP BY concept_name, streak
