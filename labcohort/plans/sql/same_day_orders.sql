-- Pairs of orders of one person, location and day.
-- uses: order_history
SELECT c.person_id, c.patient_name, c.pt_location, c.local_date,
       c.accession AS cbc_accession, c.received_local AS cbc_received_local,
       c.order_procedure AS cbc_order_procedure,
       m.accession AS micro_accession, m.received_local AS micro_received_local,
       m.order_procedure AS micro_order_procedure
FROM order_history c
JOIN order_history m ON m.person_id = c.person_id AND m.local_date = c.local_date
     AND m.pt_location IS NOT DISTINCT FROM c.pt_location
WHERE c.kind = 'cbc' AND m.kind = 'micro'
