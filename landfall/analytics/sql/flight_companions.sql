-- The others on each traveller's flight, and the listed states that the flight went on to.
-- uses: air_arrivals, listed_states
SELECT
    imm_main_cic_id, imm_airline, flight_no, imm_port, imm_arrival_date,
    count(*) OVER flight - 1 AS companions,
    count(DISTINCT state_code) OVER flight AS address_states
FROM air_arrivals LEFT JOIN listed_states ON state_code = imm_address
WHERE imm_main_cic_id IS NOT NULL AND imm_port IS NOT NULL AND imm_arrival_date IS NOT NULL
WINDOW flight AS (PARTITION BY imm_airline, flight_no, imm_port, imm_arrival_date)
