-- Travellers from the state of their port to the state of their address.
-- uses: routed_arrivals
SELECT
    from_state,
    to_state,
    count(*) AS travellers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM routed_arrivals
GROUP BY from_state, to_state
