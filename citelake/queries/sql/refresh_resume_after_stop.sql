-- uses: scheduled_harvest
SELECT concept_name, 1::BIGINT AS batches, count(*) AS works_landed,
  sum(flat_rows)::BIGINT AS master_rows, sum(flat_rows * cited_by_count)::BIGINT AS master_citations
FROM (SELECT *, if(title IS NULL, 0, coalesce(len(authorships), 0)) AS flat_rows FROM scheduled_harvest)
GROUP BY concept_name
