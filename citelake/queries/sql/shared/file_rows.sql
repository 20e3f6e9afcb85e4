-- uses: file_copies
SELECT work_id, title,
  coalesce(read_number(raw_year), 0) AS publication_year,
  coalesce(read_number(raw_count), 0) AS cited_by_count,
  document ->> '$.primary_topic.display_name' AS topic,
  document ->> '$.primary_topic.domain.display_name' AS domain,
  document ->> '$.primary_topic.field.display_name' AS field,
  a ->> '$.author.display_name' AS author_name,
  a ->> '$.author.id' AS author_id,
  a ->> '$.institutions[0].display_name' AS institution,
  batch_name, work_pos, (n - 1)::INT AS auth_pos
FROM (SELECT *, unnest(authorships) AS a, generate_subscripts(authorships, 1) AS n FROM file_copies)
WHERE title IS NOT NULL
