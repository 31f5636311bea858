-- Every case is tested against every hour.
-- uses: result_cases
SELECT g.catalog_cd, hour_utc, count(opened) AS pending, min(opened) AS oldest_opened_utc
FROM (SELECT catalog_cd,
             unnest(generate_series(TIMESTAMP '2024-02-26 05:00:00', TIMESTAMP '2024-03-18 04:00:00',
                                    INTERVAL 1 HOUR)) AS hour_utc
      FROM (SELECT DISTINCT catalog_cd FROM result_cases)) g
LEFT JOIN result_cases c ON c.catalog_cd = g.catalog_cd AND result_id <> 0
     AND opened <= hour_utc AND coalesce(closed, TIMESTAMP 'infinity') > hour_utc
WHERE g.catalog_cd IN (SELECT catalog_cd FROM result_cases WHERE result_id <> 0)
GROUP BY ALL
