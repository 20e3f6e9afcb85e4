-- uses: best_institutions
SELECT * FROM best_institutions
