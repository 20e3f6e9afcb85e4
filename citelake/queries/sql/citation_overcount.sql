WITH marked AS (
  SELECT *,
    row_number() OVER (PARTITION BY topic, work_id, batch_name, work_pos ORDER BY auth_pos) = 1 AS first_of_copy,
    row_number() OVER (PARTITION BY topic, work_id ORDER BY batch_name, work_pos, auth_pos) = 1 AS first_of_work
  FROM works_flat
  WHERE topic IS NOT NULL AND work_id IS NOT NULL
)
SELECT topic, count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS by_row,
  sum(cited_by_count) FILTER (first_of_copy)::BIGINT AS by_copy,
  sum(cited_by_count) FILTER (first_of_work)::BIGINT AS by_work,
  by_row / nullif(by_work, 0) AS inflation
FROM marked
GROUP BY topic
