-- uses: links
WITH RECURSIVE lowest(author_id, component) USING KEY (author_id) AS (
  SELECT DISTINCT author_id, author_id FROM works_flat WHERE author_id IS NOT NULL
  UNION ALL
  SELECT other, min(changed.component)
  FROM lowest changed
  JOIN links ON one = changed.author_id
  JOIN recurring.lowest known ON known.author_id = other
  WHERE changed.component < known.component
  GROUP BY other
)
SELECT author_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
