-- The arrivals, by the first condition of the fact that they fail.
-- uses: dim_arrival, dim_news, listed_ports, port_city_rows
WITH outcomes AS (
    SELECT
        CASE
            WHEN imm_main_cic_id IS NULL THEN 1
            WHEN imm_month IS DISTINCT FROM 4 THEN 2
            WHEN imm_arrival_date IS NULL
                OR imm_arrival_date NOT BETWEEN DATE '2016-04-01' AND DATE '2016-04-02' THEN 3
            WHEN NOT EXISTS (FROM dim_news WHERE news_publish_time = imm_arrival_date) THEN 4
            WHEN NOT EXISTS (FROM listed_ports WHERE imm_port = dim_arrival.imm_port) THEN 5
            WHEN NOT EXISTS (FROM port_city_rows WHERE imm_port = dim_arrival.imm_port) THEN 6
            ELSE 7
        END AS reached
    FROM dim_arrival
)
SELECT step_no, outcome, count(reached) AS travellers
FROM (
    VALUES (1, 'no_id'), (2, 'other_month'), (3, 'outside_window'), (4, 'no_article'),
        (5, 'unknown_port'), (6, 'no_city_rows'), (7, 'notified')
) AS steps (step_no, outcome)
LEFT JOIN outcomes ON reached = step_no
GROUP BY ALL
