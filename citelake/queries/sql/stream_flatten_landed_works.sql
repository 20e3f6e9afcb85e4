-- uses: copy_rows
SELECT DISTINCT * FROM copy_rows
