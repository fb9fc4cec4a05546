-- For each coded column, the rows and values that its lookup table lacks.
-- uses: dim_arrival, dim_demographics, dim_labels, listed_ports
WITH used (column_name, lookup, value) AS (
    SELECT 'imm_port', 'imm_destination_city', imm_port FROM dim_arrival
    UNION ALL SELECT 'imm_cntyl', 'imm_city_res_label', imm_cntyl::VARCHAR FROM dim_arrival
    UNION ALL SELECT 'imm_model', 'imm_travel_code', imm_model::VARCHAR FROM dim_arrival
    UNION ALL SELECT 'imm_address', 'imm_address', imm_address FROM dim_arrival
    UNION ALL SELECT 'imm_visa', 'imm_visa', imm_visa::VARCHAR FROM dim_arrival
    UNION ALL SELECT 'cidemo_state_code', 'imm_address', cidemo_state_code FROM dim_demographics
    UNION ALL
    SELECT 'value_of_alias_imm_destination_city', 'imm_address', port_state_code FROM listed_ports
),
declared (column_name) AS (
    VALUES ('imm_port'), ('imm_cntyl'), ('imm_model'), ('imm_address'), ('imm_visa'),
        ('cidemo_state_code'), ('value_of_alias_imm_destination_city')
)
SELECT
    column_name,
    count(lookup) AS checked_rows,
    count(lookup) - count(value) AS null_rows,
    count(value) FILTER (code IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (code IS NULL) AS orphan_values
FROM declared
LEFT JOIN used USING (column_name)
LEFT JOIN dim_labels ON table_name = lookup AND code = value
GROUP BY ALL
