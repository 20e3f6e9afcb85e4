-- uses: selected_works
SELECT selection_id, publication_year, count(*) AS total_works FROM selected_works GROUP BY ALL
