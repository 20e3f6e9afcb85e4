-- uses: works
WITH cited AS (
  SELECT work_id, field, publication_year, greatest(cited_by_count, 0) AS citations FROM works
  WHERE field IS NOT NULL AND publication_year > 0
)
SELECT *, citations / nullif(avg(citations) OVER peers, 0) AS relative_impact,
  (rank() OVER ascending - 1) / count(*) OVER peers AS percentile,
  (rank() OVER ascending - 1) * 10 >= 9 * count(*) OVER peers AS top_tenth
FROM cited
WINDOW peers AS (PARTITION BY field, publication_year),
  ascending AS (PARTITION BY field, publication_year ORDER BY citations)
