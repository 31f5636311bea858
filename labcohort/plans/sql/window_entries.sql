-- The lines of both extracts for every window, with the person and codes behind them.
-- uses: run_windows, study_charges, accepted_versions, rendered_results, reference_bounds
-- uses: mrn_periods, code_texts
WITH shown_results AS (
    SELECT result_id, perform_dt_tm, result_text AS cbc_result, reference_low, reference_high,
           (SELECT display FROM code_texts WHERE code = task_assay_cd) AS assay
    FROM accepted_versions
    JOIN lab_result USING (result_id)
    JOIN rendered_results USING (perform_result_id)
    JOIN reference_bounds USING (reference_range_factor_id)
    WHERE task_assay_cd IS NULL
       OR task_assay_cd IN (SELECT code_value FROM study_code WHERE list_name = 'assay')
), lines AS (
    SELECT run_id, end_utc, kind, person_id, patient_name, accession_nbr, accession, received_local,
           catalog_cd, unit_cd, activity_type_cd, assay, cbc_result, reference_low, reference_high,
           bool_or(posted_dt_tm <= end_utc AND (kind = 'micro' OR perform_dt_tm <= end_utc)) AS known_at_launch
    FROM study_charges c
    JOIN run_windows ON in_lab_dt_tm BETWEEN start_utc AND end_utc
    LEFT JOIN shown_results r ON r.result_id = if(kind = 'cbc', c.result_id, NULL)
    WHERE kind = 'micro' OR r.result_id IS NOT NULL
    GROUP BY ALL
), decoded AS (
    SELECT *,
           (SELECT alias_value FROM mrn_periods a
            WHERE a.person_id = lines.person_id AND valid_from <= end_utc AND end_utc < valid_until
            ORDER BY valid_from DESC, alias_value DESC LIMIT 1) AS mrn,
           (SELECT display FROM code_texts WHERE code = catalog_cd) AS order_procedure,
           (SELECT display FROM code_texts WHERE code = unit_cd) AS pt_location,
           (SELECT display FROM code_texts WHERE code = activity_type_cd) AS activity_type
    FROM lines
)
SELECT *, row_number() OVER (
           PARTITION BY run_id, kind
           ORDER BY patient_name NULLS FIRST, accession_nbr NULLS FIRST, mrn NULLS FIRST,
                    received_local, order_procedure NULLS FIRST, pt_location NULLS FIRST,
                    activity_type NULLS FIRST, assay NULLS FIRST, cbc_result NULLS FIRST,
                    reference_low NULLS FIRST, reference_high NULLS FIRST) - 1 AS row_index
FROM decoded
