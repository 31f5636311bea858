-- Every run's blood count lines.
-- uses: window_entries
SELECT run_id, row_index, patient_name, accession AS cbc_accession_nbr, mrn,
       received_local AS cbc_date_time_in_lab, order_procedure AS cbc_order_procedure, pt_location,
       activity_type AS cbc_activity_type, assay, cbc_result, reference_low, reference_high
FROM window_entries
WHERE kind = 'cbc'
