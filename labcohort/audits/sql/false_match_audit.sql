-- Report rows that join two persons.
-- uses: entry_pairs
SELECT run_id, cbc_person_id, micro_person_id,
       CASE WHEN mrn IS NOT NULL THEN 'shared_mrn' WHEN patient_name IS NOT NULL THEN 'namesake'
            ELSE 'unidentified' END AS cause,
       count(*) AS report_rows
FROM entry_pairs
WHERE cbc_person_id <> micro_person_id
GROUP BY ALL
