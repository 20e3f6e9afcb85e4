-- uses: consolidated
SELECT domain, field, topic, title, cited_by_count, publication_year, institution,
  row_number() OVER (PARTITION BY topic ORDER BY cited_by_count DESC, work_id)::INT AS place
FROM consolidated
WHERE topic IS NOT NULL
QUALIFY place <= 10
