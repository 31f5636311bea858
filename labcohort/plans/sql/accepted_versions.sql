-- Result versions with an accepted status.
SELECT v.*, s.cdf_meaning AS status
FROM perform_result v
JOIN code_value s ON s.code_value = v.result_status_cd
WHERE s.code_set = 1901 AND s.cdf_meaning IN ('VERIFIED', 'AUTOVERIFIED', 'CORRECTED')
