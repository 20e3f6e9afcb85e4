-- uses: copies
WITH newest AS (
  SELECT * FROM copies
  WHERE work_id IS NOT NULL AND title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY harvested_at DESC, batch_name DESC, work_pos DESC) = 1
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY cited_by_count DESC, work_id)::INT AS place,
  work_id, title, cited_by_count
FROM newest
WHERE topic IS NOT NULL
QUALIFY place <= 10
