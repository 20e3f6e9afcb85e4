-- uses: checked_files
SELECT file_name AS batch_name, (n - 1)::INT AS work_pos, landed_at, document,
  document ->> 'id' AS work_id, document ->> 'title' AS title,
  document ->> 'publication_year' AS raw_year, document ->> 'cited_by_count' AS raw_count,
  json_extract(document, '$.authorships[*]') AS authorships
FROM (SELECT *, unnest(elements) AS document, generate_subscripts(elements, 1) AS n FROM checked_files)
WHERE json_type(document) = 'OBJECT'
