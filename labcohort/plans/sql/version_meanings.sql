-- Versions with the meanings of status and type.
-- uses: code_texts
SELECT perform_result_id, result_id,
       (SELECT meaning FROM code_texts WHERE code = result_status_cd) AS status,
       (SELECT meaning FROM code_texts WHERE code = result_type_cd) AS type_meaning
FROM perform_result
