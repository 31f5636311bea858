-- Instruments and assays in use that have no usable precision.
-- uses: measurements
SELECT service_resource_cd, task_assay_cd FROM measurements
EXCEPT
SELECT service_resource_cd, task_assay_cd FROM result_format WHERE decimals BETWEEN 0 AND 6
