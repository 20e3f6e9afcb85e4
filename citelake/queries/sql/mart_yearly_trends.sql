-- uses: classified
SELECT domain, field, topic, publication_year,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM classified
WHERE publication_year IS NOT NULL
GROUP BY ALL
