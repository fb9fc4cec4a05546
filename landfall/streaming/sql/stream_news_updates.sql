-- The newest version of each article id, with its training label.
-- uses: article_records
SELECT
    *,
    CASE
        WHEN news_publish_time IS NULL THEN NULL
        WHEN contains(news_title, 'covid') OR news_abstract IS NULL THEN 'Covid_News_Abstract_Null'
        ELSE 'Covid_News_Abstract'
    END AS label_covid_for_ml
FROM article_records
WHERE news_cord_uid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY news_cord_uid
    ORDER BY received_at DESC, news_source, news_title, news_licence, news_abstract,
        news_publish_time, news_authors, news_url
)
