SELECT topic, count(*) AS total_rows, count(DISTINCT work_id) AS works, count(DISTINCT author_id) AS authors,
  count(DISTINCT institution) AS institutions
FROM works_flat
GROUP BY ROLLUP (topic)
HAVING topic IS NOT NULL OR grouping(topic) = 1
