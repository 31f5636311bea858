-- Every report row, with the persons on its two sides.
-- uses: window_entries
SELECT c.run_id,
       row_number() OVER (PARTITION BY c.run_id ORDER BY c.row_index, m.row_index) - 1 AS row_index,
       c.person_id AS cbc_person_id, m.person_id AS micro_person_id,
       c.known_at_launch AND m.known_at_launch AS known_at_launch,
       c.patient_name, c.accession AS cbc_accession_nbr, c.mrn, c.received_local AS cbc_date_time_in_lab,
       c.order_procedure AS cbc_order_procedure, c.pt_location, c.activity_type AS cbc_activity_type,
       c.assay, c.cbc_result, c.reference_low, c.reference_high,
       m.accession AS micro_accession_nbr, m.received_local AS micro_date_time_in_lab,
       m.order_procedure AS micro_order_procedure, m.activity_type AS micro_activity_type
FROM window_entries c
JOIN window_entries m ON m.run_id = c.run_id
     AND m.patient_name IS NOT DISTINCT FROM c.patient_name
     AND m.mrn IS NOT DISTINCT FROM c.mrn
     AND m.pt_location IS NOT DISTINCT FROM c.pt_location
WHERE c.kind = 'cbc' AND m.kind = 'micro'
