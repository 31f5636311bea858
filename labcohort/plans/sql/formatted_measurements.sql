-- Every numeric value at its precision.
-- uses: printed_numbers
SELECT id AS perform_result_id, places AS decimals, printed AS value_text
FROM printed_numbers
WHERE role = 'value'
