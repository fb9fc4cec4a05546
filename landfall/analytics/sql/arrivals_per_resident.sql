-- Each state's monthly visitors against the population of its cities.
-- uses: dim_arrival, dim_demographics, listed_states
WITH cities AS (
    SELECT cidemo_state_code AS state_code, cidemo_city, max(cidemo_total_population) AS people
    FROM dim_demographics
    WHERE cidemo_city IS NOT NULL
    GROUP BY ALL
),
populations AS (SELECT state_code, sum(people)::BIGINT AS residents FROM cities GROUP BY ALL),
months AS (
    SELECT
        state_code, date_trunc('month', imm_arrival_date)::DATE AS arrival_month,
        count(*) AS travellers
    FROM dim_arrival JOIN listed_states ON state_code = imm_address
    WHERE imm_arrival_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN residents > 0 THEN travellers * 100000 / residents END AS per_100k
FROM months LEFT JOIN populations USING (state_code)
