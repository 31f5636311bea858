-- Results with a listed assay or none.
SELECT * FROM lab_result
WHERE task_assay_cd IS NULL
   OR task_assay_cd IN (SELECT code_value FROM study_code WHERE list_name = 'assay')
