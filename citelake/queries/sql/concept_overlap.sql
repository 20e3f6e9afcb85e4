-- uses: tagged
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY concept_id) AS size FROM tagged WHERE recent)
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, a.size AS works_a, b.size AS works_b,
  count(*) AS shared_works, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.work_id = b.work_id AND a.concept_id < b.concept_id
GROUP BY a.concept_id, b.concept_id, a.size, b.size
