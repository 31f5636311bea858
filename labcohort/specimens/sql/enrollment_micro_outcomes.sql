-- Each enrollment with the state of every result of its micro orders.
-- uses: enrollment_washout, cbc_panel_wide, study_charges, accepted_versions, rendered_results
WITH orders AS (
    SELECT e.person_id, enrollment_no, e.accession_nbr AS cbc_accession_nbr, wbc, anc,
           m.accession_nbr AS micro_accession_nbr, catalog_cd,
           coalesce(list(DISTINCT result_id) FILTER (result_id <> 0), [NULL]) AS result_ids
    FROM enrollment_washout e
    LEFT JOIN cbc_panel_wide p ON p.patient_id = e.person_id AND p.accession_nbr = e.accession_nbr
    JOIN study_charges m ON m.person_id = e.person_id AND m.unit_cd = e.unit_cd
         AND m.received_local::DATE = timezone('America/New_York', timezone('UTC', received_utc))::DATE
    WHERE kind = 'micro' AND m.accession_nbr IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT DISTINCT ON (result_id) result_id, perform_result_id, perform_dt_tm
    FROM perform_result
    ORDER BY perform_dt_tm DESC, perform_result_id DESC
)
SELECT r.*,
       CASE WHEN r.result_id IS NULL THEN 'no_result'
            WHEN status IS NOT NULL THEN 'accepted'
            WHEN once_accepted THEN 'withdrawn'
            ELSE 'pending' END AS state,
       if(state = 'accepted', result_text, NULL) AS finding,
       if(state = 'accepted', perform_dt_tm, NULL) AS reported_utc
FROM (SELECT * EXCLUDE (result_ids), unnest(result_ids) AS result_id FROM orders) r
LEFT JOIN latest USING (result_id)
LEFT JOIN rendered_results USING (perform_result_id)
LEFT JOIN (SELECT perform_result_id, status FROM accepted_versions) USING (perform_result_id)
LEFT JOIN (SELECT DISTINCT result_id, true AS once_accepted FROM accepted_versions) USING (result_id)
