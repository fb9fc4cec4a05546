-- The first five pairs of a 2016 arrival and a same-day article.
-- uses: arrivals_with_personal, dim_news
SELECT *
FROM arrivals_with_personal JOIN dim_news ON news_publish_time = imm_arrival_date
WHERE imm_year = 2016
ORDER BY imm_main_cic_id, news_cord_uid
LIMIT 5
