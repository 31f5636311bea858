-- Accepted versions per day and status.
-- uses: accepted_versions
SELECT timezone('America/New_York', timezone('UTC', perform_dt_tm))::DATE AS local_date, status,
       count(*) AS versions
FROM accepted_versions
GROUP BY ALL
