-- The tubes in each run's report.
-- uses: cohort_backfill, run_windows
SELECT run_id, cbc_accession_nbr, min(cbc_date_time_in_lab) AS received_local,
       count(DISTINCT micro_accession_nbr) AS micro_specimens,
       list_sort(list_distinct(list(micro_order_procedure))) AS micro_procedures,
       row_number() OVER (PARTITION BY cbc_accession_nbr ORDER BY window_end, run_id) = 1 AS is_new
FROM cohort_backfill
JOIN run_windows USING (run_id)
WHERE cbc_accession_nbr IS NOT NULL
GROUP BY run_id, window_end, cbc_accession_nbr
