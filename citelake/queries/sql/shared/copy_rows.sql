-- uses: copies
SELECT work_id, title, publication_year, cited_by_count, topic, domain, field,
  a.author.display_name AS author_name, a.author.id AS author_id, a.institutions[1].display_name AS institution,
  batch_name, work_pos, (n - 1)::INT AS auth_pos
FROM (SELECT *, unnest(authorships) AS a, generate_subscripts(authorships, 1) AS n FROM copies)
WHERE title IS NOT NULL
