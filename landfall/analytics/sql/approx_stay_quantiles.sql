-- The percentiles of the known stays at each port.
-- uses: dim_arrival
SELECT
    imm_port,
    count(*) AS stay_count,
    quantile_disc(stay, 0.5) AS p50_days,
    quantile_disc(stay, 0.9) AS p90_days,
    quantile_disc(stay, 0.99) AS p99_days
FROM (SELECT imm_port, (imm_departure_date - imm_arrival_date)::INTEGER AS stay FROM dim_arrival)
WHERE stay >= 0
GROUP BY ALL
