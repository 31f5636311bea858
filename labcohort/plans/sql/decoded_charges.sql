-- Every charge in readable form.
-- uses: distinct_charges, code_texts
SELECT charge_event_id, accession, received_local,
       (SELECT display FROM code_texts WHERE code = catalog_cd) AS order_procedure,
       (SELECT display FROM code_texts WHERE code = activity_type_cd) AS activity_type,
       (SELECT display FROM code_texts WHERE code = patient_fac_cd) AS facility,
       (SELECT display FROM code_texts WHERE code = unit_cd) AS pt_location
FROM distinct_charges
