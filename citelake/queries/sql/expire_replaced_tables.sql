WITH monthly AS (
  SELECT date_trunc('month', landed_at)::DATE AS month_start,
    sum(sum(if(title IS NULL, 0, coalesce(len(authorships), 0)))) OVER (ORDER BY month_start)::BIGINT AS rows_published
  FROM landed_works
  GROUP BY month_start
)
SELECT table_name, month_start, rows_published, month_start = max(month_start) OVER () AS is_current,
  if(is_current, rows_published, 0) AS rows_stored
FROM (SELECT *, unnest(['works_flat', 'all_works']) AS table_name FROM monthly)
WHERE rows_published > 0
