-- The days on which a port has at least three times its mean of the 28 days before.
-- uses: dim_arrival
WITH days AS (
    SELECT
        imm_port,
        imm_arrival_date,
        count(*) AS travellers,
        min(imm_arrival_date) OVER (PARTITION BY imm_port) AS first_day,
        coalesce(sum(count(*)) OVER (
            PARTITION BY imm_port ORDER BY imm_arrival_date
            RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ), 0) AS earlier
    FROM dim_arrival
    WHERE imm_port IS NOT NULL AND imm_arrival_date IS NOT NULL
    GROUP BY imm_port, imm_arrival_date
)
SELECT
    imm_port, imm_arrival_date, travellers,
    earlier / 28 AS baseline,
    travellers / nullif(baseline, 0) AS surge_ratio
FROM days
WHERE imm_arrival_date - first_day >= 28 AND travellers >= 3 AND travellers * 28 >= 3 * earlier
