-- Each measurement against its range.
-- uses: measurements
SELECT perform_result_id, result_value_numeric,
       if(normal_ind IN (1, 3), normal_low, NULL) AS low_bound,
       if(normal_ind IN (2, 3), normal_high, NULL) AS high_bound,
       CASE WHEN coalesce(low_bound, high_bound) IS NULL THEN 'no_range'
            WHEN low_bound > high_bound THEN 'bad_range'
            WHEN result_value_numeric < low_bound THEN 'low'
            WHEN result_value_numeric > high_bound THEN 'high'
            ELSE 'normal' END AS flag
FROM measurements
LEFT JOIN reference_range_factor USING (reference_range_factor_id)
