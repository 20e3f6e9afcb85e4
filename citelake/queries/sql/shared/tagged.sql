-- uses: corpus
SELECT DISTINCT tag.id AS concept_id, work_id, cited_by_count, publication_date,
  coalesce(publication_date >= DATE '2023-01-01', false) AS recent
FROM (SELECT *, unnest(concepts) AS tag FROM corpus)
WHERE tag.id IN (SELECT id FROM concept_catalog)
