-- uses: selected_works
SELECT * FROM selected_works
