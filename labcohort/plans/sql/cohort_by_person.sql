-- The report rows whose two sides are one person.
-- uses: entry_pairs
SELECT run_id, cbc_person_id AS person_id,
       * EXCLUDE (run_id, row_index, cbc_person_id, micro_person_id, known_at_launch)
FROM entry_pairs
WHERE cbc_person_id = micro_person_id
