-- Accepted versions, and those that print blank, per assay and type.
-- uses: accepted_versions, rendered_results
SELECT task_assay_cd, type_meaning, count(*) AS versions,
       count(*) FILTER (replace(coalesce(result_text, ''), ' ', '') = '') AS blank
FROM accepted_versions
JOIN rendered_results USING (perform_result_id)
LEFT JOIN lab_result USING (result_id)
GROUP BY ALL
