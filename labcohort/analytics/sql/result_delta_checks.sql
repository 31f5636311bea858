-- Each result beside the patient's previous one of that assay.
-- uses: measurements
WITH latest AS (
    SELECT DISTINCT ON (result_id) result_id, task_assay_cd, result_value_numeric AS result_value
    FROM measurements WHERE task_assay_cd IS NOT NULL
    ORDER BY result_id, perform_dt_tm DESC, perform_result_id DESC
), origin AS (
    SELECT DISTINCT ON (result_id) result_id, patient_id, in_lab_dt_tm AS received_utc
    FROM charge_event WHERE patient_id IS NOT NULL AND in_lab_dt_tm IS NOT NULL
    ORDER BY result_id, in_lab_dt_tm, charge_event_id
)
SELECT result_id, patient_id, task_assay_cd, received_utc, result_value,
       lag(result_id) OVER series AS previous_result_id,
       (result_value::DECIMAL(20, 6) - lag(result_value) OVER series)::DECIMAL(19, 6) AS delta,
       date_sub('second', lag(received_utc) OVER series, received_utc) AS seconds_since
FROM latest
JOIN origin USING (result_id)
WINDOW series AS (PARTITION BY patient_id, task_assay_cd ORDER BY received_utc, result_id)
