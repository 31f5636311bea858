-- Accepted numeric versions, with their assay.
-- uses: accepted_versions
SELECT v.*, r.task_assay_cd
FROM accepted_versions v
LEFT JOIN lab_result r ON r.result_id = v.result_id
WHERE result_value_numeric IS NOT NULL
  AND result_type_cd IN (SELECT code_value FROM code_value WHERE cdf_meaning IN ('3', '8'))
