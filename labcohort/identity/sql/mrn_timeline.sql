-- The winning MRN is looked up at every start and end, and kept where it changes.
-- uses: mrn_periods
WITH winners AS (
    SELECT person_id, instant,
           (SELECT alias_value FROM mrn_periods a
            WHERE a.person_id = b.person_id AND valid_from <= instant AND instant < valid_until
            ORDER BY valid_from DESC, alias_value DESC LIMIT 1) AS mrn
    FROM (SELECT DISTINCT person_id, unnest([valid_from, valid_until]) AS instant FROM mrn_periods) b
    WHERE isfinite(instant)
), changes AS (
    SELECT * FROM winners
    QUALIFY mrn IS DISTINCT FROM lag(mrn) OVER (PARTITION BY person_id ORDER BY instant)
)
SELECT person_id, instant AS period_start,
       lead(instant) OVER (PARTITION BY person_id ORDER BY instant) AS period_end, mrn
FROM changes
QUALIFY mrn IS NOT NULL
