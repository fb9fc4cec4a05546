-- The articles published during each known stay.
-- uses: dim_arrival, dim_news
SELECT
    imm_main_cic_id,
    imm_arrival_date,
    imm_departure_date,
    count(news_publish_time) AS article_count,
    count(*) FILTER (is_outbreak) AS covid_articles,
    min(news_publish_time) FILTER (is_outbreak) AS first_covid_date
FROM dim_arrival
LEFT JOIN (SELECT news_publish_time, contains(news_title, 'covid') AS is_outbreak FROM dim_news)
    ON news_publish_time BETWEEN imm_arrival_date AND imm_departure_date
WHERE imm_main_cic_id IS NOT NULL AND imm_departure_date >= imm_arrival_date
GROUP BY ALL
