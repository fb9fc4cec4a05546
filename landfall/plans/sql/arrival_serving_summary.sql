-- Travellers and ports for every mix of month, state, mode and visa.
-- uses: dim_arrival, arrivals_decoded
SELECT
    arrival_month, port_state, travel_mode, visa_category,
    count(*) AS travellers,
    count(DISTINCT imm_port) AS ports
FROM (
    SELECT
        coalesce(strftime(named.imm_arrival_date, '%Y-%m'), 'unknown') AS arrival_month,
        coalesce(port_state, 'unknown') AS port_state,
        coalesce(travel_mode, 'unknown') AS travel_mode,
        coalesce(visa_category, 'unknown') AS visa_category,
        imm_port
    FROM arrivals_decoded AS named
    JOIN dim_arrival ON named.imm_main_cic_id IS NOT DISTINCT FROM dim_arrival.imm_main_cic_id
)
GROUP BY CUBE (arrival_month, port_state, travel_mode, visa_category)
