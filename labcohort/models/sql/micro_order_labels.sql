-- Each blood specimen with its split and whether a micro specimen came within 6 hours.
-- uses: study_receipts
SELECT person_id, unit_cd, accession_nbr, received_utc,
       if(received_utc < '2024-03-11 04:00:00', 'train', 'test') AS split,
       EXISTS (SELECT 1 FROM study_receipts m
               WHERE m.kind = 'micro' AND m.person_id = c.person_id AND m.unit_cd = c.unit_cd
                 AND m.received_utc BETWEEN c.received_utc - INTERVAL 6 HOUR
                                        AND c.received_utc + INTERVAL 6 HOUR) AS label
FROM study_receipts c
WHERE kind = 'cbc'
