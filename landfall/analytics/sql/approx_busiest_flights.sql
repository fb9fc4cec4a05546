-- The flights with at least 0.2% of all air travellers.
-- uses: air_arrivals
SELECT imm_airline, flight_no, count(*) AS travellers
FROM air_arrivals
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM air_arrivals)
