-- First receipt and first acceptance of each result and procedure.
-- uses: accepted_versions
SELECT result_id, catalog_cd, min(in_lab_dt_tm) AS opened, min(perform_dt_tm) AS closed
FROM charge_event
LEFT JOIN accepted_versions USING (result_id)
WHERE result_id IS NOT NULL AND catalog_cd IS NOT NULL AND in_lab_dt_tm IS NOT NULL
GROUP BY ALL
