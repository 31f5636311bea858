-- 04:00 to 10:30 in New York on 2024-03-10.
SELECT 1 AS run_id, TIMESTAMP '2024-03-10 08:00:00' AS start_utc, TIMESTAMP '2024-03-10 14:30:00' AS end_utc
