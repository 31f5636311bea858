-- Everyone each person can reach through shared MRNs.
WITH RECURSIVE held AS (
    SELECT DISTINCT person_id, alias_value FROM alias_history SEMI JOIN person USING (person_id)
    WHERE alias_type = 'MRN' AND replace(alias_value, '0', '') <> ''
), reach(person_id, other) AS (
    SELECT person_id, person_id FROM person
    UNION
    SELECT r.person_id, b.person_id
    FROM reach r JOIN held a ON a.person_id = r.other JOIN held b USING (alias_value)
)
SELECT person_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY person_id
