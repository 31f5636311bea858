-- MRN rows that hold at some time; an open end becomes infinity.
SELECT person_id, alias_value, valid_from, coalesce(valid_to, TIMESTAMP 'infinity') AS valid_until
FROM alias_history
WHERE alias_type = 'MRN' AND alias_value <> '' AND valid_from < coalesce(valid_to, TIMESTAMP 'infinity')
