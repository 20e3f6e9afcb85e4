-- uses: copies
SELECT work_id,
  min(harvested_at) AS first_seen, first(readable_count ORDER BY harvested_at, batch_name, work_pos) AS first_citations,
  max(harvested_at) AS last_seen, last(readable_count ORDER BY harvested_at, batch_name, work_pos) AS last_citations,
  max(readable_count) AS peak_citations, last_citations - first_citations AS gain
FROM copies
WHERE work_id IS NOT NULL AND readable_count IS NOT NULL
GROUP BY work_id
