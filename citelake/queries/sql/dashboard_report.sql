-- uses: headlines, best_authors, best_institutions, best_articles
SELECT selection_id, 'works' AS panel, 1 AS place, NULL::VARCHAR AS label, total_works AS value FROM headlines
UNION ALL SELECT selection_id, 'citations', 1, NULL, total_citations FROM headlines
UNION ALL SELECT selection_id, 'years', 1, years_covered, NULL FROM headlines WHERE total_works > 0
UNION ALL SELECT selection_id, 'authors', place, author_name, total_citations FROM best_authors
UNION ALL SELECT selection_id, 'institutions', place, institution, total_works FROM best_institutions
UNION ALL SELECT selection_id, 'articles', place, title, cited_by_count FROM best_articles
UNION ALL
SELECT selection_id, 'growth', row_number() OVER (PARTITION BY selection_id ORDER BY publication_year)::INT,
  publication_year::VARCHAR, count(*)
FROM selected_works
GROUP BY selection_id, publication_year
