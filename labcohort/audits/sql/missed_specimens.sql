-- Same-day candidates that no window pairs.
-- uses: study_receipts, run_windows
WITH held AS (
    SELECT * FROM study_receipts JOIN run_windows ON received_utc BETWEEN start_utc AND end_utc
), caught AS (
    SELECT c.* FROM held c JOIN held m USING (run_id, person_id, unit_cd)
    WHERE c.kind = 'cbc' AND m.kind = 'micro'
), candidates AS (
    SELECT c.person_id, c.unit_cd, c.accession_nbr, c.received_utc, count(*) AS micro_receipts,
           bool_or(m.unit_cd = c.unit_cd) AS same_unit
    FROM study_receipts c
    JOIN study_receipts m ON m.person_id = c.person_id AND m.received_local::DATE = c.received_local::DATE
    WHERE c.kind = 'cbc' AND m.kind = 'micro'
    GROUP BY ALL
)
SELECT * EXCLUDE (same_unit),
       CASE WHEN NOT same_unit THEN 'other_unit'
            WHEN received_utc NOT IN (SELECT received_utc FROM held) THEN 'no_window'
            ELSE 'split_window' END AS reason
FROM candidates
ANTI JOIN caught USING (person_id, unit_cd, accession_nbr, received_utc)
