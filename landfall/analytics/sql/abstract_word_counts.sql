-- The uses of each word in the outbreak abstracts, and the articles that use it.
-- uses: covid_abstracts
SELECT lower(run) AS word, count(*) AS occurrences, count(DISTINCT [news_cord_uid]) AS article_count
FROM (
    SELECT news_cord_uid, unnest(regexp_extract_all(news_abstract, '[\p{L}\p{Nd}]+')) AS run
    FROM covid_abstracts
)
GROUP BY ALL
