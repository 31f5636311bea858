-- Results with their assay's text.
-- uses: code_texts
SELECT result_id, task_assay_cd, (SELECT display FROM code_texts WHERE code = task_assay_cd) AS assay
FROM lab_result
