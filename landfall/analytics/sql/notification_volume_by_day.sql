-- The rows that the fact would have on each day.
-- uses: dim_arrival, dim_news, port_city_rows
SELECT
    imm_arrival_date,
    count(*) AS travellers,
    (SELECT count(*) FROM dim_news WHERE news_publish_time = imm_arrival_date) AS article_count,
    count(city_rows) AS reachable_travellers,
    (SELECT count(*) FROM dim_news WHERE news_publish_time = imm_arrival_date)
        * coalesce(sum(city_rows), 0)::BIGINT AS notifications
FROM dim_arrival
LEFT JOIN (SELECT imm_port, count(*) AS city_rows FROM port_city_rows GROUP BY ALL) USING (imm_port)
WHERE imm_main_cic_id IS NOT NULL AND imm_arrival_date IS NOT NULL
GROUP BY imm_arrival_date
