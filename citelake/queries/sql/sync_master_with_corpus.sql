-- uses: corpus
SELECT w.* REPLACE (coalesce(c.readable_count, w.cited_by_count) AS cited_by_count)
FROM works_flat w LEFT JOIN corpus c ON c.work_id = w.work_id
WHERE w.work_id IS NULL OR c.work_id IS NOT NULL
