-- uses: resolved_requests, concept_ranks
SELECT request_id,
  CASE WHEN r.concept_id IS NULL THEN 'unmatched' WHEN count(work_id) = 0 THEN 'empty' ELSE 'landed' END AS outcome,
  r.concept_id, count(work_id) AS works_landed
FROM resolved_requests r
LEFT JOIN concept_ranks c ON r.concept_id = c.concept_id AND work_pos < coalesce(max_works, 500)
GROUP BY request_id, r.concept_id
