-- uses: selected
SELECT selection_id,
  row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, institution)::INT AS place,
  institution, count(*) AS total_works
FROM selected
WHERE institution IS NOT NULL
GROUP BY selection_id, institution
QUALIFY place <= 20
