-- uses: classified
SELECT domain, field, topic, institution,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM classified
WHERE institution IS NOT NULL
GROUP BY ALL
