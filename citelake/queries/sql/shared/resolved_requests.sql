SELECT r.request_id, r.max_works, c.id AS concept_id, c.display_name,
  count(c.id) OVER (PARTITION BY r.request_id) AS matches
FROM harvest_requests r
LEFT JOIN concept_catalog c ON r.concept_name <> '' AND contains(lower(c.display_name), lower(r.concept_name))
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY length(c.display_name), c.id) = 1
