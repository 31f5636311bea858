-- Each charge once, with its unit, local receipt time and printed accession.
SELECT DISTINCT c.* REPLACE (nullif(accession_nbr, '') AS accession_nbr),
       e.encntr_id IS NOT NULL AS has_encounter,
       e.loc_nurse_unit_cd AS unit_cd,
       timezone('America/New_York', timezone('UTC', in_lab_dt_tm)) AS received_local,
       nullif(c.accession_nbr, '')[3:4] || '-' || c.accession_nbr[5:7] || '-' || c.accession_nbr[8:15] AS accession
FROM charge_event c
LEFT JOIN encounter e ON e.encntr_id = c.encntr_id
