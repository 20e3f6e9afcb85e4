-- uses: links
WITH RECURSIVE leaders AS (
  SELECT author_id FROM works_flat
  WHERE author_id IS NOT NULL
  GROUP BY author_id
  ORDER BY sum(cited_by_count) DESC, author_id
  LIMIT 20
), reached(author_id, hops, nearest_leader) USING KEY (author_id) AS (
  SELECT author_id, 0, author_id FROM leaders
  UNION ALL
  SELECT other, min(hops) + 1, min(nearest_leader) FROM reached JOIN links ON one = author_id
  WHERE other NOT IN (SELECT author_id FROM recurring.reached)
  GROUP BY other
)
SELECT DISTINCT author_id, hops, nearest_leader
FROM works_flat LEFT JOIN reached USING (author_id)
WHERE author_id IS NOT NULL
