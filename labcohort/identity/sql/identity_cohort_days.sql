-- Days on which a cluster of registrations has both kinds of receipt in a unit.
-- uses: study_receipts, patient_identity_clusters
SELECT cluster_id, unit_cd, received_local::DATE AS local_date,
       count(*) FILTER (kind = 'cbc') AS cbc_receipts, count(*) FILTER (kind = 'micro') AS micro_receipts,
       count(DISTINCT person_id) AS persons,
       count(DISTINCT (person_id, kind)) = count(DISTINCT person_id) AS recovered
FROM study_receipts
JOIN patient_identity_clusters USING (person_id)
GROUP BY ALL
HAVING count(DISTINCT kind) = 2
