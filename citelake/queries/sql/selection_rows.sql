-- uses: selected
SELECT * FROM selected
