-- uses: works, teams
WITH ranked AS (
  SELECT teams.author_id, greatest(cited_by_count, 0) AS citations, publication_year,
    row_number() OVER (PARTITION BY teams.author_id ORDER BY cited_by_count DESC) AS place
  FROM teams JOIN works USING (work_id)
), spellings AS (
  SELECT author_id, author_name FROM works_flat
  WHERE work_id IS NOT NULL AND author_name IS NOT NULL
  GROUP BY author_id, author_name
  QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(DISTINCT work_id) DESC, author_name) = 1
)
SELECT author_id, author_name, count(*) AS total_works, sum(citations)::BIGINT AS total_citations,
  count(*) FILTER (citations >= place)::INT AS h_index,
  min(publication_year) FILTER (publication_year > 0) AS first_year,
  max(publication_year) FILTER (publication_year > 0) AS last_year
FROM ranked LEFT JOIN spellings USING (author_id)
GROUP BY ALL
