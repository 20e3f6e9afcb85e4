-- uses: selected_works
SELECT selection_id, count(title) AS total_works, coalesce(sum(cited_by_count), 0)::BIGINT AS total_citations,
  min(publication_year) AS first_year, max(publication_year) AS last_year,
  min(publication_year) || ' - ' || max(publication_year) AS years_covered
FROM saved_selections LEFT JOIN selected_works USING (selection_id)
GROUP BY selection_id
