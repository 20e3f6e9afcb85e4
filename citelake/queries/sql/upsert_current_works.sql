-- uses: newest_copies
SELECT work_id, title, publication_year, cited_by_count, topic, batch_name, harvested_at, first_harvested_at
FROM newest_copies
