-- Charges with their person and unit.
-- uses: distinct_charges
SELECT charge_event_id, person_id, nullif(name_full_formatted, '') AS patient_name, encntr_id, unit_cd
FROM distinct_charges
JOIN person ON person_id = patient_id
WHERE has_encounter
