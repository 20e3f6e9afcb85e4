WITH parts AS (
  SELECT *, regexp_extract(file_name, '(?s)^works_(.+)_(\d{8}_\d{6})_[0-9a-f]{8}\.json$', ['slug', 'moment']) AS part
  FROM landing_files
), timed AS (
  SELECT *, try_strptime(part.moment, '%Y%m%d_%H%M%S') AS harvested_at,
    if(harvested_at IS NULL, NULL, replace(part.slug, '_', ' ')) AS concept_name
  FROM parts
)
SELECT file_name, concept_name, harvested_at,
  date_diff('second', harvested_at, date_trunc('second', landed_at)) AS delay_seconds,
  harvested_at IS NOT NULL
    AND row_number() OVER (PARTITION BY concept_name ORDER BY harvested_at DESC, file_name DESC) = 1 AS is_newest
FROM timed
