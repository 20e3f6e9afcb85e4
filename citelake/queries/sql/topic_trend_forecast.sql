-- uses: works
WITH recent AS (
  SELECT topic, publication_year FROM works WHERE topic IS NOT NULL AND publication_year BETWEEN 2021 AND 2025
), points AS (
  SELECT topic, x, count(*) FILTER (publication_year = x) AS y
  FROM (SELECT *, unnest(range(2021, 2026)) AS x FROM recent)
  GROUP BY ALL
)
SELECT topic, sum(y)::BIGINT AS total_works, round(regr_slope(y, x), 1) + 0 AS slope,
  round(greatest(regr_intercept(y, x) + 2026 * regr_slope(y, x), 0), 1) AS forecast_works
FROM points
GROUP BY topic
