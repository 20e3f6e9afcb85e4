WITH signed AS (
  SELECT id, trim(regexp_replace(lower(title), '[\x09-\x0D ]+', ' ', 'g'), ' ') AS plain, a.author.id AS author_id
  FROM (SELECT id, title, unnest(authorships) AS a FROM work_corpus)
), unnamed AS (
  SELECT batch_name, work_pos, author_id,
    nullif(trim(regexp_replace(lower(title), '[\x09-\x0D ]+', ' ', 'g'), ' '), '') AS plain
  FROM works_flat
  WHERE work_id IS NULL
)
SELECT batch_name, work_pos, count(DISTINCT id) AS candidates,
  CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS status,
  if(candidates = 1, min(id), NULL) AS work_id
FROM unnamed LEFT JOIN signed USING (plain, author_id)
GROUP BY batch_name, work_pos
