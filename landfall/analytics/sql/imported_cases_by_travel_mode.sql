-- Visitors by week, state and mode, each counting for their origin's cases per resident.
-- uses: dim_arrival, listed_states, listed_modes, fact_weekly_cases
WITH visitors AS (
    SELECT *, imm_arrival_date - CAST(isodow(imm_arrival_date) - 1 AS INTEGER) AS week_start
    FROM dim_arrival
    JOIN listed_states ON state_code = imm_address
    WHERE imm_arrival_date IS NOT NULL
),
rates AS (
    SELECT week_start, TRY_CAST(area_code AS BIGINT) AS imm_cntyl, new_cases / population AS rate
    FROM fact_weekly_cases
    WHERE area_kind = 'origin' AND population > 0
)
SELECT
    week_start,
    state_code,
    travel_mode,
    count(*) AS travellers,
    count(rate) AS rated_travellers,
    coalesce(sum(rate), 0) AS expected_cases
FROM visitors
LEFT JOIN listed_modes USING (imm_model)
LEFT JOIN rates USING (week_start, imm_cntyl)
GROUP BY ALL
