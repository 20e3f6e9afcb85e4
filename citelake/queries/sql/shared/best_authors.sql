-- uses: selected
SELECT selection_id,
  row_number() OVER (PARTITION BY selection_id ORDER BY sum(cited_by_count) DESC, author_name)::INT AS place,
  author_name, sum(cited_by_count)::BIGINT AS total_citations
FROM selected
WHERE author_name IS NOT NULL
GROUP BY selection_id, author_name
QUALIFY place <= 20
