-- The abstracts of the articles with the keyword in their title.
-- uses: dim_news
SELECT news_cord_uid, news_abstract
FROM dim_news
WHERE contains(news_title, 'covid') AND news_abstract IS NOT NULL
