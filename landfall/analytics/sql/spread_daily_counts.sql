-- Entries by day, state and mode, with the trailing week.
-- uses: dim_arrival, listed_ports, listed_states, listed_modes
SELECT
    *,
    (sum(travellers) OVER (
        PARTITION BY state_code, imm_model
        ORDER BY imm_arrival_date RANGE INTERVAL 6 DAYS PRECEDING
    ))::BIGINT AS travellers_7_days
FROM (
    SELECT imm_arrival_date, state_code, imm_model, state_name, travel_mode, count(*) AS travellers
    FROM dim_arrival
    JOIN listed_ports USING (imm_port)
    JOIN listed_states ON state_code = port_state_code
    JOIN listed_modes USING (imm_model)
    WHERE imm_arrival_date IS NOT NULL
    GROUP BY ALL
)
