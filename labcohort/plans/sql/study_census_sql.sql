-- Micro orders and their patients per location, procedure and day of the pilot.
-- uses: study_charges, code_texts
WITH orders AS (
    SELECT DISTINCT person_id, accession_nbr, received_local, catalog_cd, unit_cd, activity_type_cd
    FROM study_charges
    WHERE kind = 'micro' AND in_lab_dt_tm BETWEEN '2024-02-26 05:00:00' AND '2024-03-18 03:59:59'
), census AS (
    SELECT u.display AS pt_location, p.display AS order_procedure,
           received_local::DATE AS local_date, count(*) AS orders,
           count(DISTINCT person_id) AS patients, min(received_local) AS first_received_local
    FROM orders
    LEFT JOIN code_texts u ON u.code = unit_cd
    LEFT JOIN code_texts p ON p.code = catalog_cd
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY pt_location NULLS FIRST, order_procedure NULLS FIRST, local_date) - 1 AS row_index, *
FROM census
