-- Blood and micro receipts of one person and unit at most 14 hours apart.
-- uses: study_receipts
SELECT person_id, unit_cd, c.accession_nbr AS cbc_accession_nbr, c.received_utc AS cbc_received_utc,
       m.accession_nbr AS micro_accession_nbr, m.received_utc AS micro_received_utc,
       date_sub('second', c.received_utc, m.received_utc) AS gap_seconds
FROM study_receipts c
JOIN study_receipts m USING (person_id, unit_cd)
WHERE c.kind = 'cbc' AND m.kind = 'micro'
  AND m.received_utc BETWEEN c.received_utc - INTERVAL 14 HOUR AND c.received_utc + INTERVAL 14 HOUR
