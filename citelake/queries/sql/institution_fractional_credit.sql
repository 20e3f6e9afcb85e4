-- uses: corpus
WITH authors AS (
  SELECT work_id, greatest(cited_by_count, 0) AS citations, len(authorships) AS size, unnest(authorships) AS a
  FROM corpus
), named AS (
  SELECT *, list_distinct([i.display_name FOR i IN a.institutions]) AS names FROM authors
), shares AS (
  SELECT work_id, citations, a.institutions[1].display_name AS listed_first, 1 / size / len(names) AS share,
    unnest(names) AS institution
  FROM named
  WHERE len(names) > 0
)
SELECT institution, count(DISTINCT work_id) AS total_works,
  count(DISTINCT work_id) FILTER (institution = listed_first) AS first_listed_works,
  sum(share) AS fractional_works, sum(share * citations) AS fractional_citations
FROM shares
GROUP BY institution
