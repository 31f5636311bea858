-- For each charge and list that has its procedure, the number of the first condition it fails.
-- uses: distinct_charges, run_windows, accepted_versions
SELECT DISTINCT list_name, charge_event_id, patient_id,
       list_position([coalesce(passed, false) FOR passed IN checks], false) AS failed
FROM (
    SELECT list_name, charge_event_id, patient_id, [
        true,
        patient_id IN (SELECT person_id FROM person),
        has_encounter,
        unit_cd IN (SELECT code_value FROM study_code WHERE list_name = 'unit'),
        patient_fac_cd IS NULL
            OR patient_fac_cd IN (SELECT code_value FROM study_code WHERE list_name = 'facility'),
        EXISTS (SELECT 1 FROM run_windows WHERE in_lab_dt_tm BETWEEN start_utc AND end_utc),
        result_id IN (SELECT result_id FROM lab_result),
        result_id IN (SELECT result_id FROM lab_result WHERE task_assay_cd IS NULL
                      OR task_assay_cd IN (SELECT code_value FROM study_code WHERE list_name = 'assay')),
        result_id IN (SELECT result_id FROM accepted_versions),
        result_id IN (SELECT result_id FROM accepted_versions
                      JOIN reference_range_factor USING (reference_range_factor_id)),
        false] AS checks
    FROM distinct_charges JOIN study_code ON code_value = catalog_cd
)
