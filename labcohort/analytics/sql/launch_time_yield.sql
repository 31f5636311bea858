-- Every pair tried against every launch of its day.
-- uses: study_charges, accepted_versions
WITH reportable AS (
    SELECT result_id, min(perform_dt_tm) AS stored_utc
    FROM accepted_versions
    JOIN lab_result USING (result_id)
    SEMI JOIN reference_range_factor USING (reference_range_factor_id)
    WHERE task_assay_cd IS NULL
       OR task_assay_cd IN (SELECT code_value FROM study_code WHERE list_name = 'assay')
    GROUP BY ALL
), receipts AS (
    SELECT kind, person_id, unit_cd, accession_nbr, in_lab_dt_tm, received_local,
           min(if(kind = 'cbc', greatest(posted_dt_tm, stored_utc), posted_dt_tm)) AS ready_utc
    FROM study_charges
    LEFT JOIN reportable USING (result_id)
    WHERE in_lab_dt_tm IS NOT NULL AND accession_nbr IS NOT NULL
      AND (kind = 'micro' OR stored_utc IS NOT NULL)
    GROUP BY ALL
), clocks AS (
    SELECT TIME '00:00' + to_minutes(range) AS clock FROM range(1440)
), launches AS (
    SELECT day, clock, day + clock AS window_end,
           day + if(clock < TIME '10:36', TIME '04:00', TIME '10:00') AS window_start,
           timezone('UTC', timezone('America/New_York', day + clock)) AS end_utc
    FROM (SELECT DISTINCT received_local::DATE AS day FROM receipts), clocks
), pairs AS (
    SELECT day, clock, c.person_id, (c.person_id, c.unit_cd, c.accession_nbr, c.in_lab_dt_tm) AS tube,
           greatest(c.ready_utc, m.ready_utc) <= end_utc AS shown
    FROM receipts c
    JOIN receipts m ON m.person_id = c.person_id AND m.unit_cd = c.unit_cd
         AND m.received_local::DATE = c.received_local::DATE
    JOIN launches ON day = c.received_local::DATE
    WHERE c.kind = 'cbc' AND m.kind = 'micro'
      AND c.received_local BETWEEN window_start AND window_end
      AND m.received_local BETWEEN window_start AND window_end
)
SELECT left(clock::VARCHAR, 5) AS launch_time, count(shown) AS pairs_possible,
       count(*) FILTER (shown) AS pairs_shown, count(DISTINCT tube) FILTER (shown) AS cbc_receipts,
       count(DISTINCT (day, person_id)) FILTER (shown) AS patient_days
FROM clocks
LEFT JOIN pairs USING (clock)
GROUP BY clock
