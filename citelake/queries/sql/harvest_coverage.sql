-- uses: tagged
WITH marked AS (
  SELECT concept_id, display_name, work_id, greatest(cited_by_count, 0) AS citations,
    EXISTS (SELECT 1 FROM works_flat f WHERE f.work_id = tagged.work_id) AS covered
  FROM tagged JOIN concept_catalog ON id = concept_id
  WHERE recent
)
SELECT concept_id, display_name, count(*) AS recent_works, count(*) FILTER (covered) AS covered_works,
  covered_works / recent_works AS work_share,
  sum(if(covered, citations, 0)) / nullif(sum(citations), 0) AS citation_share,
  first(work_id ORDER BY citations DESC, work_id) FILTER (NOT covered) AS missed_work_id,
  max(citations) FILTER (NOT covered) AS missed_citations
FROM marked
GROUP BY concept_id, display_name
