SELECT author_name, author_id,
  count(*) OVER (PARTITION BY author_name) AS ids_of_name, count(*) OVER (PARTITION BY author_id) AS names_of_id,
  count(DISTINCT work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM works_flat
WHERE author_name IS NOT NULL AND author_id IS NOT NULL
GROUP BY author_name, author_id
QUALIFY ids_of_name > 1 OR names_of_id > 1
