-- The first flat row of each work.
SELECT * FROM works_flat
WHERE work_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY batch_name, work_pos, auth_pos) = 1
