-- Distinct counts by day, unit and section, with subtotals.
-- uses: distinct_charges
SELECT (3 - bit_count(grouping(receipt_date, unit_cd, activity_type_cd)))::INT AS depth,
       receipt_date, unit_cd, activity_type_cd, count(*) AS charges,
       count(DISTINCT accession_nbr) AS specimens, count(DISTINCT patient_id) AS patients
FROM (SELECT *, received_local::DATE AS receipt_date FROM distinct_charges)
GROUP BY ROLLUP (receipt_date, unit_cd, activity_type_cd)
