-- uses: walked_pages
SELECT fetch_id, page_no, concept_name, status,
  if(status = 200, 'bad_body', 'bad_status') AS reason, works_before AS works_landed
FROM walked_pages
WHERE reached AND works_before < 200 AND json_type(value, '$.results') IS DISTINCT FROM 'ARRAY'
