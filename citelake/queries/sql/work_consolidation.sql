-- uses: consolidated
SELECT * FROM consolidated
