WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY batch_name, work_pos, auth_pos) AS n FROM works_flat WHERE work_id IS NOT NULL
)
SELECT work_id, arg_min(title, n) AS title, arg_min(cited_by_count, n) AS cited_by_count,
  arg_min(publication_year, n) AS publication_year,
  arg_min(topic, n) AS topic, arg_min(domain, n) AS domain, arg_min(field, n) AS field,
  list_sort(list_distinct(list(institution))) AS institution,
  count(DISTINCT (batch_name, work_pos)) AS copies
FROM numbered
GROUP BY work_id
