-- The dated articles, labelled as outbreak news only if the title has the keyword.
-- uses: dim_news
SELECT
    news_cord_uid,
    news_title,
    news_publish_time,
    CASE
        WHEN contains(news_title, 'covid') AND news_abstract IS NULL THEN 'Covid_News_Abstract_Null'
        WHEN contains(news_title, 'covid') THEN 'Covid_News_Abstract'
        ELSE 'Other News'
    END AS label_covid_for_ml
FROM dim_news
WHERE news_publish_time IS NOT NULL
