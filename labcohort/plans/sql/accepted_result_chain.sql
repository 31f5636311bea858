-- Accepted versions with their charge, patient, unit and range.
-- uses: distinct_charges, accepted_versions
SELECT charge_event_id, perform_result_id, c.result_id, person_id, unit_cd, r.task_assay_cd,
       v.service_resource_cd, in_lab_dt_tm, result_value_numeric, normal_ind, normal_low, normal_high
FROM distinct_charges c
JOIN person ON person_id = patient_id
JOIN lab_result r ON r.result_id = c.result_id
JOIN accepted_versions v ON v.result_id = c.result_id
JOIN reference_range_factor USING (reference_range_factor_id)
WHERE has_encounter
