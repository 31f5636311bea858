-- Receipts numbered per kind and day.
-- uses: study_receipts
SELECT kind, received_local::DATE AS receipt_date,
       row_number() OVER (PARTITION BY kind, receipt_date
                          ORDER BY received_utc, accession_nbr, person_id, unit_cd) - 1 AS row_index,
       person_id, unit_cd, accession_nbr, received_utc
FROM study_receipts
