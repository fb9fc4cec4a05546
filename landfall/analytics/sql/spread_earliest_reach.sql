-- The first day on which a chain of travellers connects each state to each other.
-- uses: routed_arrivals, listed_states
WITH RECURSIVE journeys AS (
    SELECT DISTINCT from_state, to_state, imm_arrival_date
    FROM routed_arrivals
    WHERE from_state <> to_state AND year(imm_arrival_date) = 2016
),
visits (start_state, reached_state, reached_on) AS (
    SELECT state_code, state_code, DATE '2016-04-01' FROM listed_states
    UNION
    SELECT start_state, to_state, min(imm_arrival_date) + 1
    FROM visits JOIN journeys ON from_state = reached_state AND imm_arrival_date >= reached_on
    GROUP BY start_state, to_state
)
SELECT start_state, reached_state, min(reached_on) AS reached_on FROM visits GROUP BY ALL
