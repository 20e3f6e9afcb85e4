-- uses: checked_files, file_copies
SELECT f.landed_at::DATE AS landed_on, count(DISTINCT file_name) AS files_found, count(reason) AS files_skipped,
  count(work_pos) AS works_read, count(work_pos) FILTER (len(authorships) = 0) AS works_without_authors,
  coalesce(sum(len(authorships)), 0)::BIGINT AS rows_extracted,
  coalesce(sum(len(authorships)) FILTER (title IS NOT NULL), 0)::BIGINT AS rows_saved
FROM checked_files f LEFT JOIN file_copies ON batch_name = file_name
GROUP BY ALL
