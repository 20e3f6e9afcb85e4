-- uses: copies
WITH known AS (
  SELECT month_start, domain, cited_by_count
  FROM (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS month_start FROM copies)
  JOIN copies ON landed_at < month_start + INTERVAL 1 MONTH
  WHERE work_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY month_start, work_id ORDER BY harvested_at DESC, batch_name DESC, work_pos DESC
  ) = 1
)
SELECT month_start, domain, count(*) AS total_works, sum(cited_by_count)::BIGINT AS total_citations
FROM known
GROUP BY ALL
