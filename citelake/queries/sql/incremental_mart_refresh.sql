-- uses: copy_rows
SELECT domain, field, topic, author_name,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM (SELECT * FROM works_flat UNION ALL SELECT * FROM copy_rows)
WHERE domain IS NOT NULL AND field IS NOT NULL AND topic IS NOT NULL AND author_name IS NOT NULL
GROUP BY ALL
