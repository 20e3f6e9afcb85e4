SELECT min(publication_year) AS min_year, max(publication_year) AS max_year FROM works_flat
