-- uses: selected
SELECT * FROM selected
QUALIFY row_number() OVER (PARTITION BY selection_id, work_id ORDER BY batch_name, work_pos, auth_pos) = 1
