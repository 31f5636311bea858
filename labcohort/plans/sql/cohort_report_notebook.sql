-- The report of one interactive launch.
-- uses: noon_window as run_windows, cohort_backfill
SELECT * EXCLUDE (run_id, row_index) FROM cohort_backfill
