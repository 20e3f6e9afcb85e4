-- uses: corpus
SELECT * EXCLUDE (batch_name, work_pos) FROM works_flat
UNION ALL
SELECT work_id, title, publication_year, cited_by_count, topic, domain, field,
  a.author.display_name, a.author.id, a.institutions[1].display_name, (n - 1)::INT
FROM (SELECT *, unnest(authorships) AS a, generate_subscripts(authorships, 1) AS n FROM corpus)
ANTI JOIN works_flat USING (work_id)
WHERE title IS NOT NULL
