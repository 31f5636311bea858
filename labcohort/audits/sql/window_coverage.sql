-- Receipts per hour by the number of runs that cover them.
-- uses: study_receipts, run_windows
SELECT kind, received_local::DATE AS local_date, hour(received_local)::INT AS local_hour,
       count(*) AS receipts, count(*) FILTER (runs = 0) AS uncovered,
       count(*) FILTER (runs = 1) AS covered_once, count(*) FILTER (runs > 1) AS covered_again
FROM (SELECT *, (SELECT count(*) FROM run_windows WHERE received_utc BETWEEN start_utc AND end_utc) AS runs
      FROM study_receipts)
GROUP BY ALL
