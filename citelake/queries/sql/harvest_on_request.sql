-- uses: resolved_requests, concept_ranks, corpus
SELECT request_id, work_pos, concept_id, work_id, title, cited_by_count
FROM resolved_requests JOIN concept_ranks USING (concept_id) JOIN corpus USING (work_id)
WHERE work_pos < coalesce(max_works, 500)
