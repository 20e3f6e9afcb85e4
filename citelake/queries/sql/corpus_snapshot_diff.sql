-- uses: newest_copies, corpus
WITH matched AS (
  SELECT work_id, c.cited_by_count - l.cited_by_count AS citation_gain,
    list_filter([
      if(l.title IS DISTINCT FROM c.title, 'title', NULL),
      if(l.publication_year <> c.publication_year, 'publication_year', NULL),
      if(l.cited_by_count <> c.cited_by_count, 'cited_by_count', NULL),
      if(l.topic IS DISTINCT FROM c.topic, 'topic', NULL),
      if(coalesce([a.author.id FOR a IN l.authorships], [])
         IS DISTINCT FROM coalesce([a.author.id FOR a IN c.authorships], []), 'authors', NULL)
    ], lambda name: name IS NOT NULL) AS changed_fields
  FROM newest_copies l JOIN corpus c USING (work_id)
)
SELECT work_id, if(len(changed_fields) > 0, 'changed', 'same') AS status, changed_fields, citation_gain FROM matched
UNION ALL SELECT work_id, 'withdrawn', [], NULL FROM newest_copies ANTI JOIN corpus USING (work_id)
UNION ALL SELECT work_id, 'not_harvested', [], NULL FROM corpus ANTI JOIN newest_copies USING (work_id)
