-- uses: tagged
SELECT concept_id, work_id, display_name, publication_date, cited_by_count
FROM tagged JOIN concept_catalog ON id = concept_id
WHERE recent
