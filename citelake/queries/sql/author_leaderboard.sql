-- uses: best_authors
SELECT * FROM best_authors
