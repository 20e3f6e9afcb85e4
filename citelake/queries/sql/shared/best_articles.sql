-- uses: selected_works
SELECT selection_id,
  row_number() OVER (PARTITION BY selection_id ORDER BY cited_by_count DESC, work_id NULLS FIRST)::INT AS place,
  work_id, title, cited_by_count, publication_year, topic
FROM selected_works
QUALIFY place <= 10
