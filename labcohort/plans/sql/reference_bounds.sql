-- The printed bounds of every range.
-- uses: printed_numbers
SELECT reference_range_factor_id, low.printed AS reference_low, high.printed AS reference_high
FROM reference_range_factor
LEFT JOIN printed_numbers low ON low.role = 'low' AND low.id = reference_range_factor_id
LEFT JOIN printed_numbers high ON high.role = 'high' AND high.id = reference_range_factor_id
