-- The unlisted ports and addresses that trimming and upper case would repair.
-- uses: dim_arrival, dim_labels
SELECT column_name, code_value, upper(trim(code_value, ' ')) AS repaired_code, count(*) AS row_count
FROM (
    SELECT 'imm_port', 'imm_destination_city', imm_port FROM dim_arrival
    UNION ALL
    SELECT 'imm_address', 'imm_address', imm_address FROM dim_arrival
) AS used (column_name, lookup, code_value)
WHERE NOT EXISTS (FROM dim_labels WHERE table_name = lookup AND code = code_value)
    AND EXISTS (FROM dim_labels WHERE table_name = lookup AND code = upper(trim(code_value, ' ')))
GROUP BY ALL
