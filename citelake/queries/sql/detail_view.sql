-- uses: selected
SELECT selection_id,
  row_number() OVER (PARTITION BY selection_id ORDER BY cited_by_count DESC, batch_name, work_pos, auth_pos)::INT AS place,
  title, publication_year, cited_by_count, domain, topic, author_name, institution
FROM selected
QUALIFY place <= 1000
