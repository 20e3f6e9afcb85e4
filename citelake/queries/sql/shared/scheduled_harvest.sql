-- uses: concept_ranks, corpus
WITH resolved AS (
  SELECT concept_name, id AS concept_id
  FROM unnest(['Artificial intelligence', 'Economics', 'Sociology', 'History', 'Physics', 'Biology',
               'Geopolitics', 'Statistics', 'Mathematics']) AS searches(concept_name)
  JOIN concept_catalog ON contains(lower(display_name), lower(concept_name))
  QUALIFY row_number() OVER (PARTITION BY concept_name ORDER BY length(display_name), id) = 1
)
SELECT * FROM resolved JOIN concept_ranks USING (concept_id) JOIN corpus USING (work_id) WHERE work_pos < 200
