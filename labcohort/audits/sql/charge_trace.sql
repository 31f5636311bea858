-- The first failed condition of each charge, by name.
-- uses: first_failures
SELECT list_name AS kind, charge_event_id, patient_id,
       if(failed > if(list_name = 'cbc', 10, 6), 'extracted',
          ['unknown_person', 'unknown_encounter', 'unlisted_unit', 'unlisted_facility', 'outside_windows',
           'unknown_result', 'unlisted_assay', 'not_accepted', 'unknown_range'][failed - 1]) AS outcome
FROM first_failures
WHERE list_name IN ('cbc', 'micro')
