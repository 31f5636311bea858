-- Each launch's window. A local time is read with the offset of summer time if that gives the same
-- wall-clock time back, else with that of winter time: the earlier instant, and forward in a gap.
WITH parsed AS (
    SELECT run_id, entry_point,
           CASE WHEN strftime(try_strptime(launched_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = launched_at
                     AND length(launched_at) = 19 AND launched_at NOT LIKE '0000%'
                THEN try_strptime(launched_at, '%Y-%m-%d %H:%M:%S') END AS window_end
    FROM report_run
), bounded AS (
    SELECT run_id, window_end,
           window_end::DATE + CASE
               WHEN window_end::TIME < if(entry_point = 'notebook', TIME '13:36:00', TIME '10:36:00')
               THEN TIME '04:00:00' ELSE TIME '10:00:00' END AS window_start
    FROM parsed
)
SELECT run_id, window_end IS NOT NULL AS is_valid, window_start, window_end,
       timezone('UTC', timezone('America/New_York', window_start)) AS start_utc,
       window_end + if(
           timezone('America/New_York', timezone('UTC', window_end + INTERVAL 4 HOUR)) = window_end,
           INTERVAL 4 HOUR, INTERVAL 5 HOUR) AS end_utc,
       strftime(window_end, '%Y%m%d%H%M%S') AS file_stamp
FROM bounded
