-- The first charge for each piece of work, with its repeats counted.
SELECT first(charge_event_id ORDER BY posted_dt_tm, charge_event_id) AS charge_event_id, patient_id,
       min(posted_dt_tm) AS posted_dt_tm,
       count(DISTINCT charge_event_id) - 1 AS rebilled,
       count(*) - count(DISTINCT charge_event_id) AS redelivered
FROM charge_event
GROUP BY patient_id, encntr_id, result_id, nullif(accession_nbr, ''), in_lab_dt_tm, catalog_cd,
         activity_type_cd
