-- uses: works
WITH counts AS (
  SELECT topic, publication_year, count(*) AS total_works FROM works
  WHERE topic IS NOT NULL AND publication_year > 0
  GROUP BY ALL
)
SELECT c.*, coalesce(p.total_works, 0) AS previous_works, (c.total_works - p.total_works) / p.total_works AS growth,
  sum(c.total_works) OVER (PARTITION BY c.topic ORDER BY c.publication_year)::BIGINT AS running_works,
  c.total_works / sum(c.total_works) OVER (PARTITION BY c.publication_year) AS year_share,
  rank() OVER (PARTITION BY c.publication_year ORDER BY c.total_works DESC)::INT AS place
FROM counts c LEFT JOIN counts p ON p.topic = c.topic AND p.publication_year = c.publication_year - 1
