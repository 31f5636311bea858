-- MRNs in both extracts of a run but not in its report.
-- uses: window_entries, entry_pairs
SELECT c.run_id, c.mrn, count(DISTINCT c.row_index) AS cbc_rows, count(DISTINCT m.row_index) AS micro_rows,
       bool_or(c.patient_name IS NOT DISTINCT FROM m.patient_name) AS name_agrees,
       bool_or(c.pt_location IS NOT DISTINCT FROM m.pt_location) AS location_agrees
FROM window_entries c
JOIN window_entries m ON m.run_id = c.run_id AND m.mrn = c.mrn
WHERE c.kind = 'cbc' AND m.kind = 'micro' AND replace(c.mrn, '0', '') <> ''
  AND NOT EXISTS (SELECT 1 FROM entry_pairs p WHERE p.run_id = c.run_id AND p.mrn = c.mrn)
GROUP BY ALL
