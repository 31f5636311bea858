-- Versions of the type that shows a word and a comment.
-- uses: version_comments, rendered_results
SELECT perform_result_id, nullif(result_value_alpha, '') AS result_value_alpha, note, result_text AS shown
FROM perform_result
JOIN version_comments USING (perform_result_id)
JOIN rendered_results USING (perform_result_id)
WHERE type_meaning = '4'
