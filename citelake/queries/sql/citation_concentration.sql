-- uses: works
WITH ranked AS (
  SELECT topic, greatest(cited_by_count, 0) AS citations, count(*) OVER (PARTITION BY topic) AS n,
    row_number() OVER (PARTITION BY topic ORDER BY cited_by_count DESC) AS place
  FROM works
  WHERE topic IS NOT NULL
)
SELECT topic, count(*) AS total_works, sum(citations)::BIGINT AS total_citations,
  median(citations::DOUBLE) AS median_citations,
  sum(citations) FILTER (place <= ceil(n / 10)) / nullif(sum(citations), 0) AS top_tenth_share,
  sum(citations * (n + 1 - 2 * place)) / nullif(count(*) * sum(citations), 0) AS gini
FROM ranked
GROUP BY topic
