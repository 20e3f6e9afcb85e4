-- uses: tagged
SELECT concept_id, work_id,
  (row_number() OVER (PARTITION BY concept_id ORDER BY cited_by_count DESC, work_id) - 1)::INT AS work_pos
FROM tagged
WHERE recent
