WITH homes AS (
  SELECT author_id, publication_year, institution FROM works_flat
  WHERE author_id IS NOT NULL AND work_id IS NOT NULL AND institution IS NOT NULL AND publication_year > 0
  GROUP BY author_id, publication_year, institution
  QUALIFY row_number() OVER (
    PARTITION BY author_id, publication_year ORDER BY count(DISTINCT work_id) DESC, institution
  ) = 1
)
SELECT author_id, publication_year, lag(publication_year) OVER career AS previous_year,
  lag(institution) OVER career AS from_institution, institution AS to_institution
FROM homes
WINDOW career AS (PARTITION BY author_id ORDER BY publication_year)
QUALIFY from_institution <> to_institution
