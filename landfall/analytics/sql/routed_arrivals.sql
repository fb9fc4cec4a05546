-- The arrivals whose port's state and address are both listed states.
-- uses: dim_arrival, listed_ports, listed_states
SELECT imm_main_cic_id, imm_arrival_date, port_state_code AS from_state, imm_address AS to_state
FROM dim_arrival JOIN listed_ports USING (imm_port)
WHERE port_state_code IN (SELECT state_code FROM listed_states)
    AND imm_address IN (SELECT state_code FROM listed_states)
