-- uses: file_copies
SELECT 'file' AS layout, batch_name, work_pos, landed_at::DATE AS landed_on, work_id, title,
  len(authorships)::INT AS authors
FROM file_copies
UNION
SELECT 'parsed', batch_name, work_pos, landed_at::DATE, id, title, coalesce(len(authorships), 0)::INT FROM landed_works
