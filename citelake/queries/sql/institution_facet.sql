SELECT institution, row_number() OVER (ORDER BY institution)::INT AS place,
  if(length(institution) > 50, left(institution, 50) || '...', institution) AS label
FROM works_flat
WHERE institution IS NOT NULL
GROUP BY institution
