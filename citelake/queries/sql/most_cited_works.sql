-- uses: best_articles
SELECT * FROM best_articles
