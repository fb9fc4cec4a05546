-- Every arrival with names for its codes.
-- uses: dim_arrival, current_entries, dim_labels, listed_ports, listed_states, listed_modes
WITH origins AS (
    SELECT TRY_CAST(code AS INTEGER) AS imm_cntyl, arg_min(label, entry_no) AS origin_name
    FROM current_entries
    WHERE format_name = 'i94cntyl' AND regexp_full_match(code, '[0-9]{1,7}')
    GROUP BY ALL
)
SELECT
    imm_main_cic_id,
    imm_arrival_date,
    port_city,
    entered.state_name AS port_state,
    staying.state_name AS address_state,
    travel_mode,
    visas.label AS visa_category,
    origin_name
FROM dim_arrival
LEFT JOIN listed_ports USING (imm_port)
LEFT JOIN listed_modes USING (imm_model)
LEFT JOIN origins USING (imm_cntyl)
LEFT JOIN listed_states AS entered ON entered.state_code = port_state_code
LEFT JOIN listed_states AS staying ON staying.state_code = imm_address
LEFT JOIN dim_labels AS visas ON visas.table_name = 'imm_visa' AND visas.code = imm_visa::VARCHAR
