-- The three leading origins of each port and month.
-- uses: dim_arrival
SELECT
    imm_port,
    arrival_month,
    (row_number() OVER (port_month ORDER BY travellers DESC, imm_cntyl))::INTEGER AS place,
    imm_cntyl,
    travellers,
    travellers / sum(travellers) OVER port_month AS share
FROM (
    SELECT
        imm_port, date_trunc('month', imm_arrival_date)::DATE AS arrival_month, imm_cntyl,
        count(*) AS travellers
    FROM dim_arrival
    WHERE imm_port IS NOT NULL AND imm_cntyl IS NOT NULL AND imm_arrival_date IS NOT NULL
    GROUP BY ALL
)
WINDOW port_month AS (PARTITION BY imm_port, arrival_month)
QUALIFY place <= 3
