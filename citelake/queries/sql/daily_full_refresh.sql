-- uses: scheduled_harvest, file_rows
WITH flat AS (
  SELECT domain, field, topic, publication_year, work_id, cited_by_count FROM file_rows
  UNION ALL
  SELECT domain, field, topic, publication_year, work_id, cited_by_count
  FROM (SELECT *, unnest(authorships) FROM scheduled_harvest WHERE title IS NOT NULL)
)
SELECT domain, field, topic, publication_year,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM flat
WHERE domain IS NOT NULL AND field IS NOT NULL AND topic IS NOT NULL
GROUP BY ALL
