-- Every run's report.
-- uses: entry_pairs
SELECT * EXCLUDE (cbc_person_id, micro_person_id, known_at_launch) FROM entry_pairs
