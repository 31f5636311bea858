-- The charge rows received from 2024-02-26 to 2024-03-17 in New York.
-- uses: typed_charges
SELECT * FROM typed_charges
WHERE in_lab_dt_tm BETWEEN TIMESTAMP '2024-02-26 05:00:00' AND TIMESTAMP '2024-03-18 03:59:59'
