-- Versions with their comment.
-- uses: plain_text
SELECT perform_result_id, result_id, note FROM perform_result LEFT JOIN plain_text USING (long_text_id)
