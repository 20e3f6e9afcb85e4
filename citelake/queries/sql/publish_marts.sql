-- uses: classified, best_of_topic
WITH items AS (
  SELECT 'yearly_trends' AS mart, publication_year::VARCHAR AS item, * FROM classified
  UNION ALL SELECT 'top_authors', author_name, * FROM classified
  UNION ALL SELECT 'top_institutions', institution, * FROM classified
)
SELECT mart, domain, field, topic, item, count(DISTINCT work_id) AS total_works,
  sum(cited_by_count)::BIGINT AS citations, NULL::BIGINT AS publication_year, NULL::VARCHAR[] AS institutions
FROM items
WHERE item IS NOT NULL
GROUP BY mart, domain, field, topic, item
UNION ALL
SELECT 'top_works', domain, field, topic, title, NULL, cited_by_count, publication_year, institution FROM best_of_topic
