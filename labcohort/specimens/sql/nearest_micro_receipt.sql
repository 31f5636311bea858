-- The nearest of all micro receipts of each blood specimen's person.
-- uses: study_receipts
SELECT c.person_id, c.unit_cd, c.accession_nbr, c.received_utc, m.accession_nbr AS micro_accession_nbr,
       date_sub('second', c.received_utc, m.received_utc) AS gap_seconds
FROM study_receipts c
LEFT JOIN study_receipts m ON m.kind = 'micro' AND m.person_id = c.person_id
WHERE c.kind = 'cbc'
QUALIFY row_number() OVER (
    PARTITION BY c.person_id, c.unit_cd, c.accession_nbr, c.received_utc
    ORDER BY abs(epoch_us(m.received_utc) - epoch_us(c.received_utc)), m.received_utc, m.accession_nbr) = 1
