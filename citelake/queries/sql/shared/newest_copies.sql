-- uses: copies
SELECT *, min(harvested_at) OVER (PARTITION BY work_id) AS first_harvested_at
FROM copies
WHERE work_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY harvested_at DESC, batch_name DESC, work_pos DESC) = 1
