-- uses: copies, copy_rows
WITH taken AS (
  SELECT work_id, batch_name, work_pos FROM copies
  WHERE work_id IS NOT NULL AND title IS NOT NULL AND len(authorships) > 0
  QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY harvested_at DESC, batch_name DESC, work_pos DESC) = 1
)
SELECT * FROM works_flat ANTI JOIN taken USING (work_id)
UNION ALL
SELECT DISTINCT * FROM copy_rows SEMI JOIN taken USING (batch_name, work_pos)
