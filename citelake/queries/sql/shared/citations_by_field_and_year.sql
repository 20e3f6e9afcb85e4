-- uses: works
SELECT field, publication_year, list(cited_by_count) AS citations FROM works WHERE field IS NOT NULL GROUP BY ALL
