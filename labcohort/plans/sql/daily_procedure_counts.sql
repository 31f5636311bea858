-- Charges per day and procedure in that period.
-- uses: charges_in_period, code_texts
SELECT receipt_date AS local_date, catalog_cd, display AS order_procedure,
       count(DISTINCT charge_event_id) AS charges
FROM charges_in_period
LEFT JOIN code_texts ON code = catalog_cd
GROUP BY ALL
