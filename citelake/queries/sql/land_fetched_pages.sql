-- uses: walked_pages
SELECT fetch_id, (works_before + n - 1)::INT AS work_pos, page_no, concept_name,
  document ->> 'id' AS work_id, document ->> 'title' AS title
FROM (SELECT *, unnest(results) AS document, generate_subscripts(results, 1) AS n FROM walked_pages WHERE reached)
WHERE works_before + n <= 200
