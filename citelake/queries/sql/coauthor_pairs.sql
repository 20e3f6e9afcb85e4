-- uses: teams
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS shared_works,
  sum(1 / (a.team_size - 1)) AS strength
FROM teams a JOIN teams b ON a.work_id = b.work_id AND a.author_id < b.author_id
GROUP BY ALL
