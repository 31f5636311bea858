-- One row per specimen of each kind.
-- uses: study_charges
SELECT kind, person_id, unit_cd, accession_nbr, in_lab_dt_tm AS received_utc, received_local,
       count(*) AS charges
FROM study_charges
WHERE in_lab_dt_tm IS NOT NULL AND accession_nbr IS NOT NULL
GROUP BY ALL
