-- Each result's first acceptance.
-- uses: accepted_versions
SELECT result_id, min(perform_dt_tm) AS accepted_utc FROM accepted_versions GROUP BY result_id
