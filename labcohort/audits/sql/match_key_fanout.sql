-- Rows per match key and run.
-- uses: window_entries
SELECT *, report_rows / nullif(sum(report_rows) OVER (PARTITION BY run_id), 0) AS run_share
FROM (
    SELECT run_id, patient_name, mrn, pt_location,
           count(*) FILTER (kind = 'cbc') AS cbc_rows, count(*) FILTER (kind = 'micro') AS micro_rows,
           cbc_rows * micro_rows AS report_rows, count(DISTINCT person_id) AS persons
    FROM window_entries
    GROUP BY run_id, patient_name, mrn, pt_location
)
