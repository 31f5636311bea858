-- Encounters in listed units.
SELECT encntr_id, loc_nurse_unit_cd AS unit_cd
FROM encounter
SEMI JOIN study_code ON list_name = 'unit' AND code_value = loc_nurse_unit_cd
