-- The corpus with each work once, and its values cleaned.
SELECT DISTINCT ON (id)
  id AS work_id, title, publication_date, authorships, concepts,
  coalesce(read_number(w.publication_year), 0) AS publication_year,
  coalesce(read_number(w.cited_by_count), 0) AS cited_by_count,
  read_number(w.cited_by_count) AS readable_count,
  primary_topic.display_name AS topic,
  primary_topic.domain.display_name AS domain,
  primary_topic.field.display_name AS field
FROM work_corpus w
