-- uses: served
WITH choices AS (
  SELECT * FROM served WHERE domain IS NOT NULL AND topic IS NOT NULL
  UNION ALL SELECT * REPLACE (NULL AS topic) FROM served WHERE domain IS NOT NULL
  UNION ALL SELECT * REPLACE (NULL AS domain) FROM served WHERE topic IS NOT NULL
  UNION ALL SELECT * REPLACE (NULL AS domain, NULL AS topic) FROM served
), firsts AS (
  SELECT * FROM choices
  QUALIFY row_number() OVER (PARTITION BY domain, topic, work_id ORDER BY batch_name, work_pos, auth_pos) = 1
)
SELECT domain, topic, count(*) AS total_works, sum(cited_by_count)::BIGINT AS total_citations,
  min(publication_year) AS first_year, max(publication_year) AS last_year
FROM firsts
GROUP BY ALL
