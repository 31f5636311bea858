-- Holders of each MRN, counted at every instant at which someone begins to hold it.
-- uses: mrn_periods
SELECT mrn, max(holders) AS peak_holders, min(instant) AS first_conflict_utc,
       (SELECT count(DISTINCT person_id) FROM mrn_periods WHERE alias_value = mrn) AS holders_ever
FROM (
    SELECT a.alias_value AS mrn, a.valid_from AS instant, count(DISTINCT b.person_id) AS holders
    FROM mrn_periods a
    JOIN mrn_periods b ON b.alias_value = a.alias_value
         AND b.valid_from <= a.valid_from AND a.valid_from < b.valid_until
    GROUP BY ALL
)
WHERE holders > 1
GROUP BY mrn
