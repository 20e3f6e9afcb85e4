-- uses: served
SELECT * FROM served
