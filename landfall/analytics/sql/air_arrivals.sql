-- The arrivals by air that name their flight.
-- uses: dim_arrival
SELECT *, coalesce(nullif(ltrim(imm_flight_no, '0'), ''), '0') AS flight_no
FROM dim_arrival
WHERE imm_model = 1 AND imm_airline <> '' AND imm_flight_no <> ''
