-- Rows, nulls and empty strings of every source column.
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[3] AS null_count,
       counts[2] - counts[3] AS emptied_count
FROM (
    SELECT 'charge_event' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM charge_event
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'person' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM person
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'encounter' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM encounter
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'lab_result' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM lab_result
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'perform_result' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM perform_result
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'alias_history' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM alias_history
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'text_store' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM text_store
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'code_value' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM code_value
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'reference_range_factor' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM reference_range_factor
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'result_format' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] FROM result_format
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
