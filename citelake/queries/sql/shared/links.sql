-- uses: teams
SELECT DISTINCT a.author_id AS one, b.author_id AS other FROM teams a JOIN teams b USING (work_id)
