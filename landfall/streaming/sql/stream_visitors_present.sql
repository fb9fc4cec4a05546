-- The visitors in each state on each day of 2016, by the newest version of each record.
-- uses: stream_arrival_updates, listed_states
SELECT state_code, calendar_day, count(*) AS present
FROM (
    SELECT state_code, DATE '2016-01-01' + unnest(range(366))::INTEGER AS calendar_day
    FROM listed_states
)
JOIN stream_arrival_updates ON imm_address = state_code
    AND calendar_day BETWEEN imm_arrival_date AND coalesce(imm_departure_date, DATE '9999-12-31')
GROUP BY ALL
