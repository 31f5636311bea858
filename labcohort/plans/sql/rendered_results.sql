-- The shown text of every version: each row offers a text per type, and its own type picks one.
-- uses: plain_text, formatted_measurements, code_texts
WITH parts AS (
    SELECT perform_result_id, t.meaning, note, value_text, f.display AS finding,
           coalesce(long_text_id > 0, false) AS commented,
           nullif(result_value_alpha, '') AS alpha, nullif(ascii_text, '') AS free_text,
           timezone('America/New_York', timezone('UTC', result_value_dt_tm)) AS moment
    FROM perform_result
    LEFT JOIN plain_text USING (long_text_id)
    LEFT JOIN formatted_measurements USING (perform_result_id)
    LEFT JOIN code_texts t ON t.code = result_type_cd
    LEFT JOIN code_texts f ON f.code = result_code_set_cd
)
SELECT perform_result_id, meaning AS type_meaning,
       MAP {'1': note, '2': alpha, '3': value_text,
            '4': if(commented, if(trim(alpha, ' ') > ' ', concat(alpha, ' - ', note), note), alpha),
            '6': strftime(moment, '%Y-%m-%d'), '7': free_text, '8': value_text, '9': finding,
            '11': strftime(moment, '%Y-%m-%d %H:%M:%S')}[meaning] AS result_text
FROM parts
