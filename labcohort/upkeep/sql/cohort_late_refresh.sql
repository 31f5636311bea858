-- Each run's report at launch and now.
-- uses: entry_pairs, run_windows
SELECT run_id, count(*) FILTER (known_at_launch) AS rows_at_launch, count(row_index) AS rows_now,
       count(DISTINCT cbc_accession_nbr)
           - count(DISTINCT cbc_accession_nbr) FILTER (known_at_launch) AS specimens_added,
       rows_now <> rows_at_launch AS restated
FROM run_windows
LEFT JOIN entry_pairs USING (run_id)
WHERE is_valid
GROUP BY run_id
