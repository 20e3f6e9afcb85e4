WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY institution) AS own_works
  FROM (SELECT DISTINCT institution, work_id FROM works_flat WHERE institution IS NOT NULL AND work_id IS NOT NULL)
)
SELECT a.institution, row_number() OVER (PARTITION BY a.institution ORDER BY count(*) DESC, b.institution)::INT AS place,
  b.institution AS partner, count(*) AS shared_works, count(*) / a.own_works AS share
FROM members a JOIN members b ON a.work_id = b.work_id AND a.institution <> b.institution
GROUP BY a.institution, a.own_works, b.institution
QUALIFY place <= 10
