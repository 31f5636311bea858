-- Each launch's pairs under each cutoff.
-- uses: study_receipts, run_windows
WITH variants AS (
    SELECT run_id, cutoff, end_utc,
           window_end::DATE + if(window_end::TIME < cutoff::TIME, TIME '04:00:00', TIME '10:00:00') AS window_start
    FROM (SELECT *, unnest(['10:05', '10:36', '13:36']) AS cutoff FROM run_windows WHERE is_valid)
), held AS (
    SELECT * FROM variants
    JOIN study_receipts
      ON received_utc BETWEEN timezone('UTC', timezone('America/New_York', window_start)) AND end_utc
), paired AS (
    SELECT run_id, cutoff, person_id, (person_id, unit_cd, c.accession_nbr, c.received_utc) AS receipt
    FROM held c JOIN held m USING (run_id, cutoff, person_id, unit_cd)
    WHERE c.kind = 'cbc' AND m.kind = 'micro'
)
SELECT run_id, cutoff, window_start, count(DISTINCT person_id) AS persons,
       count(DISTINCT receipt) AS cbc_receipts, count(receipt) AS pairs
FROM variants
LEFT JOIN paired USING (run_id, cutoff)
GROUP BY ALL
