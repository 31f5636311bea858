-- Every run's message, apart from its body.
-- uses: cohort_backfill, run_windows
SELECT run_id, coalesce(recipients, []) AS recipients,
       'Patients with CBC and Micro Test ' || window_start || ' to ' || window_end AS subject,
       'cohort_' || file_stamp || '.csv' AS attachment_name,
       (SELECT count(*) FROM cohort_backfill b WHERE b.run_id = w.run_id) AS report_rows
FROM run_windows w
JOIN report_run USING (run_id)
WHERE is_valid
