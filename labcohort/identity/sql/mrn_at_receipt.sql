-- Each charge's MRN at receipt and at 2024-03-18 04:00 UTC.
-- uses: distinct_charges, mrn_periods
SELECT *, receipt_mrn IS DISTINCT FROM report_mrn AS differs
FROM (
    SELECT charge_event_id,
           first(alias_value ORDER BY valid_from DESC, alias_value DESC)
               FILTER (valid_from <= in_lab_dt_tm AND in_lab_dt_tm < valid_until) AS receipt_mrn,
           first(alias_value ORDER BY valid_from DESC, alias_value DESC)
               FILTER (valid_from <= '2024-03-18 04:00:00' AND '2024-03-18 04:00:00' < valid_until) AS report_mrn
    FROM distinct_charges
    LEFT JOIN mrn_periods ON person_id = patient_id
    GROUP BY charge_event_id
)
