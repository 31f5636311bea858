-- Every charge row with its local receipt date.
SELECT * REPLACE (nullif(accession_nbr, '') AS accession_nbr),
       timezone('America/New_York', timezone('UTC', in_lab_dt_tm))::DATE AS receipt_date
FROM charge_event
