-- Every report row as a list of texts, after each run's list of column names at index -1.
-- uses: cohort_backfill, run_windows
SELECT run_id, row_index,
       [patient_name, cbc_accession_nbr, mrn, strftime(cbc_date_time_in_lab, '%Y-%m-%d %H:%M:%S'),
        cbc_order_procedure, pt_location, cbc_activity_type, assay, cbc_result, reference_low,
        reference_high, micro_accession_nbr, strftime(micro_date_time_in_lab, '%Y-%m-%d %H:%M:%S'),
        micro_order_procedure, micro_activity_type] AS fields
FROM cohort_backfill
UNION ALL
SELECT run_id, -1,
       ['patient_name', 'cbc_accession_nbr', 'mrn', 'cbc_date_time_in_lab', 'cbc_order_procedure',
        'pt_location', 'cbc_activity_type', 'assay', 'cbc_result', 'reference_low', 'reference_high',
        'micro_accession_nbr', 'micro_date_time_in_lab', 'micro_order_procedure', 'micro_activity_type']
FROM run_windows
WHERE is_valid
