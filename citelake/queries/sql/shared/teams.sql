SELECT *, count(*) OVER (PARTITION BY work_id) AS team_size
FROM (SELECT DISTINCT work_id, author_id FROM works_flat WHERE work_id IS NOT NULL AND author_id IS NOT NULL)
