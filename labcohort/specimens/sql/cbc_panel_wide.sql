-- The latest white cell and neutrophil count of each blood specimen.
-- uses: measurements
SELECT patient_id, accession_nbr,
       last(result_value_numeric ORDER BY perform_dt_tm, perform_result_id) FILTER (cdf_meaning = 'WBC') AS wbc,
       last(result_value_numeric ORDER BY perform_dt_tm, perform_result_id) FILTER (cdf_meaning = 'ANC') AS anc
FROM charge_event
JOIN measurements USING (result_id)
JOIN code_value ON code_value = task_assay_cd
WHERE patient_id IS NOT NULL AND accession_nbr <> ''
  AND catalog_cd IN (SELECT code_value FROM study_code WHERE list_name = 'cbc')
GROUP BY ALL
HAVING wbc IS NOT NULL
