-- uses: resolved_requests, tagged
SELECT request_id, matches, concept_id, display_name,
  count(work_id) AS tagged_works, count(work_id) FILTER (recent) AS recent_works
FROM resolved_requests LEFT JOIN tagged USING (concept_id)
GROUP BY ALL
