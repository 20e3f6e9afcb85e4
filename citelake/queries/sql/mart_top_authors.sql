-- uses: classified
SELECT domain, field, topic, author_name,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM classified
WHERE author_name IS NOT NULL
GROUP BY ALL
