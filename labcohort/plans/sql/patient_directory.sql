-- Persons numbered by name.
SELECT person_id, nullif(name_full_formatted, '') AS patient_name,
       row_number() OVER (ORDER BY patient_name NULLS FIRST, person_id) - 1 AS position
FROM person
