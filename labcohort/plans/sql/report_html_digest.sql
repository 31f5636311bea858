-- The cells of every run's HTML table.
-- uses: report_fields
SELECT run_id, row_index,
       if(entry_point = 'notebook', [], [if(row_index < 0, '', row_index::VARCHAR)]) || [
           coalesce(replace(replace(replace(trim(f, ' '), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'None')
           FOR f IN fields] AS cells
FROM report_fields
JOIN report_run USING (run_id)
