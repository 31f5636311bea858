-- The five smallest tickets of each unit and day.
-- uses: study_receipts
SELECT unit_cd, local_date,
       (row_number() OVER (stratum ORDER BY sha256('review|' || person_id || '|' || accession_nbr)))::INT AS draw_no,
       person_id, accession_nbr, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS weight
FROM (SELECT DISTINCT unit_cd, received_local::DATE AS local_date, person_id, accession_nbr
      FROM study_receipts WHERE kind = 'cbc')
WINDOW stratum AS (PARTITION BY unit_cd, local_date)
QUALIFY draw_no <= 5
