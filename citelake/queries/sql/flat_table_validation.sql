SELECT batch_name, count(*) AS total_rows,
  count(*) - count(DISTINCT (work_pos, auth_pos)) AS repeated_rows,
  count(*) - count(work_id) AS no_work_id,
  count(*) FILTER (publication_year = 0) AS unknown_year,
  count(*) FILTER (cited_by_count < 0) AS negative_citations,
  count(*) - count(domain || field || topic) AS no_hierarchy,
  count(*) - count(author_name) AS no_author,
  count(*) - count(institution) AS no_institution
FROM works_flat
GROUP BY batch_name
