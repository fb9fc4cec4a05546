-- The visitors arriving in, leaving and staying in each state on every day of 2016.
-- uses: dim_arrival, listed_states
SELECT
    state_code,
    calendar_day,
    count(*) FILTER (imm_arrival_date = calendar_day) AS arrived,
    count(*) FILTER (imm_departure_date = calendar_day) AS departed,
    count(imm_arrival_date) AS present
FROM (
    SELECT state_code, DATE '2016-01-01' + unnest(range(366))::INTEGER AS calendar_day
    FROM listed_states
)
LEFT JOIN dim_arrival ON imm_address = state_code
    AND calendar_day BETWEEN imm_arrival_date AND coalesce(imm_departure_date, DATE '9999-12-31')
GROUP BY ALL
