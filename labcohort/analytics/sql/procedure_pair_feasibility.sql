-- Pairs of procedures that share a patient-day.
-- uses: distinct_charges
WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY unit_cd, catalog_cd) AS days_with_it
    FROM (SELECT DISTINCT unit_cd, patient_id, received_local::DATE AS local_date, catalog_cd FROM distinct_charges)
    WHERE unit_cd IS NOT NULL AND patient_id IS NOT NULL AND local_date IS NOT NULL AND catalog_cd IS NOT NULL
)
SELECT unit_cd, a.catalog_cd AS catalog_cd_a, b.catalog_cd AS catalog_cd_b, count(*) AS patient_days,
       count(DISTINCT patient_id) AS patients,
       count(*) / (max(a.days_with_it + b.days_with_it) - count(*)) AS jaccard
FROM tested a
JOIN tested b USING (unit_cd, patient_id, local_date)
WHERE a.catalog_cd < b.catalog_cd
GROUP BY ALL
