WITH raw AS (
  SELECT 'publication_year' AS column_name, publication_year AS raw_value FROM landed_works
  UNION ALL SELECT 'cited_by_count', cited_by_count FROM landed_works
), counted AS (
  SELECT *, read_number(raw_value) AS number, count(*) AS occurrences FROM raw GROUP BY column_name, raw_value
)
SELECT column_name, raw_value, coalesce(number, 0) AS cleaned_value,
  CASE WHEN raw_value IS NULL THEN 'missing' WHEN number IS NULL THEN 'unreadable' ELSE 'converted' END AS outcome,
  occurrences
FROM counted
WHERE raw_value IS DISTINCT FROM coalesce(number, 0)::VARCHAR
