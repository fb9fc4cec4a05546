-- The days from arrival to receipt, by month of arrival.
-- uses: arrival_records
SELECT
    date_trunc('month', imm_arrival_date)::DATE AS arrival_month,
    count(*) AS row_count,
    quantile_disc(delay, 0.5) AS p50_days,
    quantile_disc(delay, 0.95) AS p95_days,
    quantile_disc(delay, 0.99) AS p99_days,
    max(delay) AS longest_days
FROM (SELECT *, (received_at::DATE - imm_arrival_date)::INTEGER AS delay FROM arrival_records)
WHERE imm_arrival_date IS NOT NULL
GROUP BY ALL
