-- Every person's MRN at one instant.
-- uses: mrn_periods
SELECT p.person_id, first(alias_value ORDER BY valid_from DESC, alias_value DESC) AS mrn,
       count(alias_value) AS candidates
FROM person p
LEFT JOIN mrn_periods a ON a.person_id = p.person_id
     AND valid_from <= TIMESTAMP '2024-03-10 14:30:00' AND valid_until > TIMESTAMP '2024-03-10 14:30:00'
GROUP BY p.person_id
