-- uses: copy_rows
-- Every copy that an alert may name.
SELECT DISTINCT selection_id, work_id, batch_name, title
FROM saved_selections s
JOIN copy_rows w
  ON coalesce(s.domain, 'All') IN ('All', if(field = 'Arts and Humanities', 'Humanities', w.domain))
  AND coalesce(s.topic, 'All') IN ('All', w.topic)
  AND coalesce(publication_year >= year_from, true)
  AND coalesce(publication_year <= year_to, true)
  AND (coalesce(len(institutions), 0) = 0 OR list_contains(institutions, institution))
WHERE work_id IS NOT NULL
