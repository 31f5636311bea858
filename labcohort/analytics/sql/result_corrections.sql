-- Accepted versions whose text differs from the one before.
-- uses: accepted_versions, rendered_results
SELECT perform_result_id, result_id, lag(perform_result_id) OVER history AS previous_version_id,
       lag(result_text) OVER history AS previous_text, result_text AS new_text,
       date_sub('second', lag(perform_dt_tm) OVER history, perform_dt_tm) AS seconds_between
FROM accepted_versions
JOIN rendered_results USING (perform_result_id)
WINDOW history AS (PARTITION BY result_id ORDER BY perform_dt_tm, perform_result_id)
QUALIFY previous_version_id IS NOT NULL AND previous_text IS DISTINCT FROM new_text
