-- One line per order and lab section; lines that differ only in a hidden id or code look alike.
-- uses: study_charges, code_texts
SELECT kind, patient_name, accession, received_local, p.display AS order_procedure,
       u.display AS pt_location, a.display AS activity_type
FROM study_charges
LEFT JOIN code_texts p ON p.code = catalog_cd
LEFT JOIN code_texts u ON u.code = unit_cd
LEFT JOIN code_texts a ON a.code = activity_type_cd
GROUP BY kind, person_id, patient_name, accession_nbr, accession, received_local, catalog_cd,
         unit_cd, activity_type_cd, p.display, u.display, a.display
