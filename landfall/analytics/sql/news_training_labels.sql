-- The dated articles with their training label.
-- uses: dim_news
SELECT
    *,
    CASE WHEN contains(news_title, 'covid') OR news_abstract IS NULL
        THEN 'Covid_News_Abstract_Null' ELSE 'Covid_News_Abstract'
    END AS label_covid_for_ml
FROM dim_news
WHERE news_publish_time IS NOT NULL
