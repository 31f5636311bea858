-- Every result value and range bound as text, by whole-number arithmetic on millionths.
WITH numbers AS (
    SELECT 'value' AS role, perform_result_id AS id, result_value_numeric AS amount,
           service_resource_cd, task_assay_cd
    FROM perform_result LEFT JOIN lab_result USING (result_id)
    UNION ALL
    SELECT 'low', reference_range_factor_id, normal_low, service_resource_cd, task_assay_cd
    FROM reference_range_factor WHERE normal_ind IN (1, 3)
    UNION ALL
    SELECT 'high', reference_range_factor_id, normal_high, service_resource_cd, task_assay_cd
    FROM reference_range_factor WHERE normal_ind IN (2, 3)
), scaled AS (
    SELECT role, id, amount, if(decimals BETWEEN 0 AND 6, decimals, 2) AS places,
           (10 ** places)::BIGINT AS one,
           ((abs(amount)::DECIMAL(38, 6) * 1000000)::HUGEINT * one + 500000) // 1000000 AS units
    FROM numbers LEFT JOIN result_format USING (service_resource_cd, task_assay_cd)
    WHERE amount IS NOT NULL
)
SELECT role, id, places,
       if(amount < 0 AND units > 0, '-', '') || (units // one)::VARCHAR
           || if(places = 0, '', '.' || lpad((units % one)::VARCHAR, places, '0')) AS printed
FROM scaled
