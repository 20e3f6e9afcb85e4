-- Each page once, with its results and what came before it in its fetch.
WITH parsed AS (
  SELECT DISTINCT *, if(status = 200, try_cast(body AS JSON), NULL) AS value FROM api_pages
), counted AS (
  SELECT *, json_extract(value, '$.results[*]') AS results, coalesce(len(results), 0) AS found FROM parsed
)
SELECT *,
  coalesce(sum(found) OVER earlier, 0)::BIGINT AS works_before,
  coalesce(min(found) OVER earlier, 1) > 0 AS reached
FROM counted
WINDOW earlier AS (PARTITION BY fetch_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
