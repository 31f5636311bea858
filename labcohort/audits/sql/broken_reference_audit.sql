-- Missing and dangling values of each link.
WITH links(link) AS (VALUES
    ('charge_event.patient_id'), ('charge_event.encntr_id'), ('charge_event.result_id'),
    ('charge_event.catalog_cd'), ('perform_result.result_id'),
    ('perform_result.reference_range_factor_id'), ('perform_result.long_text_id'),
    ('perform_result.result_status_cd'), ('perform_result.result_type_cd'),
    ('encounter.loc_nurse_unit_cd'), ('lab_result.task_assay_cd')
), used(origin, id, found) AS (
    SELECT 'charge_event.patient_id', patient_id, patient_id IN (SELECT person_id FROM person) FROM charge_event
    UNION ALL SELECT 'charge_event.encntr_id', encntr_id, encntr_id IN (SELECT encntr_id FROM encounter) FROM charge_event
    UNION ALL SELECT 'charge_event.result_id', result_id, result_id IN (SELECT result_id FROM lab_result) FROM charge_event
    UNION ALL SELECT 'charge_event.catalog_cd', catalog_cd, catalog_cd IN (SELECT code_value FROM code_value) FROM charge_event
    UNION ALL SELECT 'perform_result.result_id', result_id, result_id IN (SELECT result_id FROM lab_result) FROM perform_result
    UNION ALL SELECT 'perform_result.reference_range_factor_id', reference_range_factor_id,
        reference_range_factor_id IN (SELECT reference_range_factor_id FROM reference_range_factor) FROM perform_result
    UNION ALL SELECT 'perform_result.long_text_id', long_text_id, long_text_id IN (SELECT long_text_id FROM text_store) FROM perform_result
    UNION ALL SELECT 'perform_result.result_status_cd', result_status_cd, result_status_cd IN (SELECT code_value FROM code_value) FROM perform_result
    UNION ALL SELECT 'perform_result.result_type_cd', result_type_cd, result_type_cd IN (SELECT code_value FROM code_value) FROM perform_result
    UNION ALL SELECT 'encounter.loc_nurse_unit_cd', loc_nurse_unit_cd, loc_nurse_unit_cd IN (SELECT code_value FROM code_value) FROM encounter
    UNION ALL SELECT 'lab_result.task_assay_cd', task_assay_cd, task_assay_cd IN (SELECT code_value FROM code_value) FROM lab_result
)
SELECT link, count(origin) AS total_rows, count(origin) - count(id) AS null_rows,
       count(*) FILTER (id = 0) AS zero_rows,
       count(*) FILTER (id <> 0 AND NOT found) AS dangling_rows,
       count(DISTINCT id) FILTER (id <> 0 AND NOT found) AS dangling_values
FROM links
LEFT JOIN used ON origin = link
GROUP BY link
