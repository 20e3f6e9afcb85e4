-- uses: copy_rows
SELECT * FROM copy_rows
