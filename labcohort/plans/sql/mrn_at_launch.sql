-- The MRN of each person in each run's window, at the launch.
-- uses: study_charges, run_windows, mrn_periods
SELECT run_id, c.person_id, last(alias_value ORDER BY valid_from, alias_value) AS mrn
FROM study_charges c
JOIN run_windows ON in_lab_dt_tm BETWEEN start_utc AND end_utc
LEFT JOIN mrn_periods a ON a.person_id = c.person_id AND valid_from <= end_utc AND end_utc < valid_until
GROUP BY ALL
