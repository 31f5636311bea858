-- Ten passes over the single values; a pass that drops nothing leaves the later ones nothing to do.
-- uses: measurements
WITH RECURSIVE survivors(pass, task_assay_cd, amount) AS (
    SELECT 0, task_assay_cd, result_value_numeric FROM measurements WHERE task_assay_cd IS NOT NULL
    UNION ALL
    SELECT pass + 1, task_assay_cd, amount FROM survivors WHERE pass < 10
    WINDOW assay AS (PARTITION BY task_assay_cd)
    QUALIFY coalesce(abs(amount - avg(amount) OVER assay) <= 3 * stddev_samp(amount) OVER assay + 1e-10, true)
), passes AS (
    SELECT task_assay_cd, pass, count(*) AS kept, avg(amount) AS kept_mean, stddev_samp(amount) AS kept_sd,
           min(amount) AS kept_low, max(amount) AS kept_high
    FROM survivors
    GROUP BY ALL
)
SELECT task_assay_cd, max(kept) OVER assay AS measurements, kept,
       (count(DISTINCT kept) OVER assay - 1)::INT AS rounds, kept_mean, kept_sd, kept_low, kept_high
FROM passes
WINDOW assay AS (PARTITION BY task_assay_cd)
QUALIFY pass = 10
