-- uses: copy_rows
SELECT domain, field, topic, publication_year,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM copy_rows
WHERE domain IS NOT NULL AND field IS NOT NULL AND topic IS NOT NULL
GROUP BY ALL
