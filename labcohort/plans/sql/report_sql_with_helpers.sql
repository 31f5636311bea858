-- Every version of the charges received from 2024-02-26 to 2024-03-17 in New York, decoded.
-- uses: distinct_charges, mrn_periods, code_texts, plain_text, formatted_measurements
SELECT charge_event_id, perform_result_id, accession,
       (SELECT alias_value FROM mrn_periods
        WHERE person_id = patient_id AND valid_from <= TIMESTAMP '2024-03-18 03:59:59'
          AND valid_until > TIMESTAMP '2024-03-18 03:59:59'
        ORDER BY valid_from DESC, alias_value DESC LIMIT 1) AS mrn,
       received_local,
       (SELECT display FROM code_texts WHERE code = catalog_cd) AS order_procedure,
       (SELECT meaning FROM code_texts WHERE code = result_type_cd) AS type_meaning,
       note, value_text
FROM distinct_charges
JOIN lab_result USING (result_id)
JOIN perform_result USING (result_id)
LEFT JOIN plain_text USING (long_text_id)
LEFT JOIN formatted_measurements USING (perform_result_id)
WHERE in_lab_dt_tm BETWEEN TIMESTAMP '2024-02-26 05:00:00' AND TIMESTAMP '2024-03-18 03:59:59'
