-- Names and MRNs that begin or end with a space.
SELECT *, nullif(trim(stored_text, ' '), '') AS trimmed_text
FROM (SELECT person_id, 'name' AS field, name_full_formatted AS stored_text FROM person
      UNION
      SELECT person_id, 'mrn', alias_value FROM alias_history WHERE alias_type = 'MRN')
WHERE stored_text LIKE ' %' OR stored_text LIKE '% '
