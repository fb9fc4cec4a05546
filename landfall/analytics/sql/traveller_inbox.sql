-- The articles of each reachable traveller's arrival day.
-- uses: dim_arrival, dim_news, port_city_rows
SELECT
    imm_main_cic_id,
    imm_arrival_date,
    port_city,
    list_sort(list(DISTINCT news_cord_uid)) AS article_ids,
    count(DISTINCT cidemo_id) AS city_rows
FROM dim_arrival
JOIN dim_news ON news_publish_time = imm_arrival_date
JOIN port_city_rows USING (imm_port)
WHERE imm_main_cic_id IS NOT NULL AND news_cord_uid IS NOT NULL
GROUP BY ALL
