WITH counts AS (
  SELECT institution, field, count(DISTINCT work_id) AS total_works FROM works_flat
  WHERE institution IS NOT NULL AND field IS NOT NULL AND work_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, total_works / sum(total_works) OVER (PARTITION BY institution) AS own_share,
  own_share / (sum(total_works) OVER (PARTITION BY field) / sum(total_works) OVER ()) AS specialization,
  row_number() OVER (PARTITION BY institution ORDER BY total_works DESC, field) = 1 AS is_main
FROM counts
