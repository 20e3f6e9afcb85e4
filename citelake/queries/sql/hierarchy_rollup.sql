-- uses: works, teams
WITH facts AS (
  SELECT domain, field, topic, work_id, cited_by_count, NULL AS author_id FROM works
  UNION ALL SELECT domain, field, topic, NULL, NULL, teams.author_id FROM works JOIN teams USING (work_id)
)
SELECT
  CASE grouping(domain, field, topic) WHEN 0 THEN 'topic' WHEN 1 THEN 'field' WHEN 3 THEN 'domain' ELSE 'all' END AS level,
  domain, field, topic, count(work_id) AS total_works, sum(cited_by_count)::BIGINT AS total_citations,
  count(DISTINCT author_id) AS authors
FROM facts
GROUP BY ROLLUP (domain, field, topic)
HAVING total_works > 0
