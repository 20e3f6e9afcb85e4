-- uses: selected
SELECT selection_id, count(title) AS total_rows, count(DISTINCT work_id) AS works, count(DISTINCT author_id) AS authors
FROM saved_selections LEFT JOIN selected USING (selection_id)
GROUP BY selection_id
