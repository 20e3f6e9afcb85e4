-- uses: best_of_topic
SELECT * FROM best_of_topic
