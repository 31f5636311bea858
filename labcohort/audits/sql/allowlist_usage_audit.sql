-- Listed codes beside used codes.
-- uses: distinct_charges
WITH used AS (
    SELECT code_domain, code, count(*) AS charges, max(posted_dt_tm) AS last_posted
    FROM (SELECT posted_dt_tm, unnest(['procedure', 'facility', 'unit', 'assay']) AS code_domain,
                 unnest([catalog_cd, patient_fac_cd, unit_cd, task_assay_cd]) AS code
          FROM distinct_charges LEFT JOIN lab_result USING (result_id))
    WHERE code IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT if(list_name IN ('cbc', 'micro'), 'procedure', list_name) AS code_domain, code_value AS code,
           count(*) AS list_entries
    FROM study_code
    WHERE list_name IN ('cbc', 'micro', 'facility', 'unit', 'assay')
    GROUP BY ALL
)
SELECT code_domain, code, coalesce(list_entries, 0) AS list_entries, coalesce(charges, 0) AS charges,
       last_posted, code IN (SELECT code_value FROM code_value) AS in_dictionary
FROM used
FULL JOIN listed USING (code_domain, code)
