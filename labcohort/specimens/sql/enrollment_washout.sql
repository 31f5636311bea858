-- Each person's eligible receipts are walked one at a time, remembering the last enrollment.
-- uses: study_receipts
WITH RECURSIVE eligible AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY received_utc, accession_nbr, unit_cd) AS turn
    FROM study_receipts c
    WHERE kind = 'cbc' AND EXISTS (
        SELECT 1 FROM study_receipts m WHERE m.kind = 'micro' AND m.person_id = c.person_id
        AND m.unit_cd = c.unit_cd AND m.received_local::DATE = c.received_local::DATE)
), walk(person_id, turn, enrolled_turn, enrolled_utc) AS (
    SELECT person_id, turn, turn, received_utc FROM eligible WHERE turn = 1
    UNION ALL
    SELECT e.person_id, e.turn,
           if(received_utc >= enrolled_utc + INTERVAL 72 HOUR, e.turn, enrolled_turn),
           if(received_utc >= enrolled_utc + INTERVAL 72 HOUR, received_utc, enrolled_utc)
    FROM walk w JOIN eligible e ON e.person_id = w.person_id AND e.turn = w.turn + 1
)
SELECT person_id, (row_number() OVER (PARTITION BY person_id ORDER BY turn))::INT AS enrollment_no,
       unit_cd, accession_nbr, received_utc, skipped_after
FROM eligible
JOIN (SELECT person_id, enrolled_turn AS turn, count(*) - 1 AS skipped_after FROM walk GROUP BY 1, 2)
     USING (person_id, turn)
