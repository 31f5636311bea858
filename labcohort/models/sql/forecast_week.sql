-- Receipts in each hour of the week from 2024-03-11, and in the same hour a week before.
-- uses: study_receipts
SELECT g.kind, g.unit_cd, slot::DATE AS local_date, hour(slot)::INT AS local_hour,
       count(*) FILTER (date_trunc('hour', received_local) = slot) AS actual,
       count(*) FILTER (date_trunc('hour', received_local) = slot - INTERVAL 7 DAY) AS week_before
FROM (SELECT *, unnest(range(TIMESTAMP '2024-03-11', TIMESTAMP '2024-03-18', INTERVAL 1 HOUR)) AS slot
      FROM (SELECT DISTINCT kind, unit_cd FROM study_receipts
            WHERE received_local::DATE BETWEEN '2024-02-26' AND '2024-03-10')) g
LEFT JOIN study_receipts r ON r.kind = g.kind AND r.unit_cd = g.unit_cd AND hour(received_local) = hour(slot)
GROUP BY ALL
