-- The smallest version of each article id.
-- uses: article_records
SELECT * EXCLUDE (received_at)
FROM article_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY news_cord_uid
    ORDER BY news_source, news_title, news_licence, news_abstract, news_publish_time,
        news_authors, news_url
)
