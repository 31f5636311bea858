-- The CSV records of every run.
-- uses: report_fields, run_windows
SELECT run_id, row_index + 1 AS line_no, 'cohort_' || file_stamp || '.csv' AS file_name,
       array_to_string([
           if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
           FOR f IN fields], ',') AS record
FROM report_fields
JOIN run_windows USING (run_id)
