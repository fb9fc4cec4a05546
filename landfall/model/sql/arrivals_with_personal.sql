-- The arrivals that have an id, each with its traveller row.
-- uses: dim_arrival, dim_personal
SELECT * FROM dim_arrival JOIN dim_personal ON imm_per_cic_id = imm_main_cic_id || '.0'
