-- uses: served
SELECT s.selection_id, w.*
FROM saved_selections s
JOIN served w
  ON (coalesce(s.domain, 'All') = 'All' OR s.domain = w.domain)
  AND (coalesce(s.topic, 'All') = 'All' OR s.topic = w.topic)
  AND (s.year_from IS NULL OR w.publication_year >= s.year_from)
  AND (s.year_to IS NULL OR w.publication_year <= s.year_to)
  AND (coalesce(len(s.institutions), 0) = 0 OR list_contains(s.institutions, w.institution))
