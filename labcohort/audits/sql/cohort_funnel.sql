-- Charges and patients that pass all conditions up to each stage.
-- uses: first_failures
WITH stages AS (
    SELECT 'cbc' AS kind, unnest(range(1, 11))::INT AS stage
    UNION ALL SELECT 'micro', unnest(range(1, 7))::INT
)
SELECT kind, stage, count(DISTINCT charge_event_id) AS charges, count(DISTINCT patient_id) AS patients
FROM stages
LEFT JOIN first_failures ON list_name = kind AND stage < failed
GROUP BY ALL
