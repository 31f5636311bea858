-- The study's orders in words.
-- uses: study_charges, code_texts
SELECT kind, person_id, patient_name, u.display AS pt_location, received_local::DATE AS local_date,
       accession_nbr[3:4] || '-' || accession_nbr[5:7] || '-' || accession_nbr[8:15] AS accession,
       received_local, p.display AS order_procedure
FROM (SELECT DISTINCT kind, person_id, patient_name, accession_nbr, received_local, catalog_cd, unit_cd
      FROM study_charges)
LEFT JOIN code_texts u ON u.code = unit_cd
LEFT JOIN code_texts p ON p.code = catalog_cd
