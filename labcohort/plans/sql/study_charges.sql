-- The charges that pass the study's code lists, once per kind.
-- uses: distinct_charges
SELECT l.list_name AS kind, p.person_id, nullif(p.name_full_formatted, '') AS patient_name, c.*
FROM distinct_charges c
JOIN (SELECT DISTINCT * FROM study_code WHERE list_name IN ('cbc', 'micro')) l ON l.code_value = c.catalog_cd
JOIN person p ON p.person_id = c.patient_id
WHERE unit_cd IN (SELECT code_value FROM study_code WHERE list_name = 'unit')
  AND (patient_fac_cd IS NULL
       OR patient_fac_cd IN (SELECT code_value FROM study_code WHERE list_name = 'facility'))
