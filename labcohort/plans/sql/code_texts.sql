-- The dictionary with empty texts as null.
SELECT code_value AS code, code_set, nullif(cdf_meaning, '') AS meaning, nullif(display, '') AS display
FROM code_value
