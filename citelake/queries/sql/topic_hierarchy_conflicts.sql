-- uses: classified
SELECT topic, domain, field, count(*) OVER (PARTITION BY topic) AS placements, count(DISTINCT work_id) AS total_works,
  row_number() OVER (PARTITION BY topic ORDER BY count(DISTINCT work_id) DESC, domain, field) = 1 AS is_main
FROM classified
GROUP BY topic, domain, field
QUALIFY placements > 1
