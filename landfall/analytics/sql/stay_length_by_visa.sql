-- The stays of each visa class and travel mode.
-- uses: arrivals_with_personal
SELECT
    imm_visatype,
    imm_model,
    count(*) AS travellers,
    count(*) FILTER (stay IS NULL) AS unknown_stays,
    count(*) FILTER (stay < 0) AS negative_stays,
    avg(stay) FILTER (stay >= 0) AS mean_days,
    median(stay) FILTER (stay >= 0) AS median_days,
    (max(stay) FILTER (stay >= 0))::INTEGER AS longest_days
FROM (SELECT *, imm_departure_date - imm_arrival_date AS stay FROM arrivals_with_personal)
GROUP BY ALL
