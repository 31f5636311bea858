-- Printed accessions with several raw numbers or patients.
-- uses: distinct_charges
SELECT accession, count(DISTINCT accession_nbr) AS raw_numbers, count(DISTINCT patient_id) AS patients
FROM distinct_charges
WHERE accession IS NOT NULL
GROUP BY accession
HAVING raw_numbers > 1 OR patients > 1
