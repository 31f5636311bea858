-- Percentiles picked from each group's sorted list of waits.
-- uses: result_cases
SELECT catalog_cd, local_hour, len(waits) AS cases,
       waits[(50 * cases + 99) // 100] AS p50_seconds, waits[(90 * cases + 99) // 100] AS p90_seconds,
       waits[(99 * cases + 99) // 100] AS p99_seconds, list_avg(waits) AS mean_seconds
FROM (
    SELECT catalog_cd, hour(timezone('America/New_York', timezone('UTC', opened)))::INT AS local_hour,
           list_sort(list(date_sub('second', opened, closed))) AS waits
    FROM result_cases
    WHERE closed >= opened
    GROUP BY ALL
)
