-- Each blood count charge whose result was accepted within 14 hours, with its split and wait.
-- uses: distinct_charges, acceptance_times
SELECT charge_event_id, if(accepted_utc < '2024-03-11 04:00:00', 'train', 'test') AS split,
       date_sub('second', in_lab_dt_tm, accepted_utc) AS actual_seconds
FROM distinct_charges
JOIN acceptance_times USING (result_id)
WHERE catalog_cd IN (SELECT code_value FROM study_code WHERE list_name = 'cbc')
  AND accepted_utc BETWEEN in_lab_dt_tm AND in_lab_dt_tm + INTERVAL 14 HOUR
