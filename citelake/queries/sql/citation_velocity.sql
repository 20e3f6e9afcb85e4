-- uses: copies
WITH daily AS (
  SELECT work_id, harvested_at::DATE AS observed_on, readable_count AS cited_by_count FROM copies
  WHERE work_id IS NOT NULL AND readable_count IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY work_id, observed_on ORDER BY harvested_at DESC, batch_name DESC, work_pos DESC
  ) = 1
)
SELECT *, lag(observed_on) OVER timeline AS previous_on, cited_by_count - lag(cited_by_count) OVER timeline AS gain,
  gain / (observed_on - previous_on) AS gain_per_day
FROM daily
WINDOW timeline AS (PARTITION BY work_id ORDER BY observed_on)
QUALIFY previous_on IS NOT NULL
