-- uses: copies
WITH moments AS (
  SELECT *, (title, publication_year, cited_by_count, topic) AS state FROM copies
  WHERE work_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_id, harvested_at ORDER BY batch_name DESC, work_pos DESC) = 1
), changes AS (
  SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY work_id ORDER BY harvested_at)
)
SELECT work_id, (row_number() OVER timeline)::INT AS version, title, publication_year, cited_by_count, topic,
  harvested_at AS valid_from, lead(harvested_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY work_id ORDER BY harvested_at)
