-- uses: file_copies
SELECT entry.key AS field_name,
  CASE
    WHEN entry.type = 'VARCHAR' THEN 'string'
    WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(entry.type)
  END AS json_type,
  count(*) AS documents, count(DISTINCT batch_name) AS files,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM file_copies, json_each(document) AS entry
GROUP BY ALL
