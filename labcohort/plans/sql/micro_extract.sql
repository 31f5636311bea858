-- Every run's microbiology lines.
-- uses: window_entries
SELECT run_id, row_index, patient_name, accession AS micro_accession_nbr, mrn,
       received_local AS micro_date_time_in_lab, order_procedure AS micro_order_procedure, pt_location,
       activity_type AS micro_activity_type
FROM window_entries
WHERE kind = 'micro'
