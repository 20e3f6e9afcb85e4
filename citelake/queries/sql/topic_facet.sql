-- uses: served
SELECT selection_id, 0 AS place, 'All' AS topic FROM saved_selections
UNION ALL
SELECT selection_id, row_number() OVER (PARTITION BY selection_id ORDER BY w.topic)::INT, w.topic
FROM saved_selections s JOIN served w ON coalesce(s.domain, 'All') = 'All' OR s.domain = w.domain
WHERE w.topic IS NOT NULL
GROUP BY selection_id, w.topic
