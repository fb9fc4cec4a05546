-- The travellers and port states of each article's publication day.
-- uses: dim_arrival, dim_news, listed_ports, listed_states
SELECT
    news_cord_uid,
    news_publish_time,
    count(imm_main_cic_id) AS travellers,
    count(DISTINCT state_code) AS port_states
FROM dim_news
LEFT JOIN dim_arrival ON imm_arrival_date = news_publish_time AND imm_main_cic_id IS NOT NULL
LEFT JOIN listed_ports USING (imm_port)
LEFT JOIN listed_states ON state_code = port_state_code
WHERE news_publish_time IS NOT NULL
GROUP BY ALL
