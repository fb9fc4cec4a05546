-- Articles and outbreak titles by month and publisher.
-- uses: dim_news
WITH listed AS (
    SELECT
        *,
        list_distinct(list_transform(
            string_split(news_source, ';'), lambda piece: nullif(trim(piece, ' '), '')
        )) AS publishers
    FROM dim_news
    WHERE news_publish_time IS NOT NULL
)
SELECT
    date_trunc('month', news_publish_time)::DATE AS publish_month,
    publisher,
    count(*) AS article_count,
    count(*) FILTER (contains(news_title, 'covid')) AS covid_titles,
    count(*) FILTER (regexp_matches(news_title, '[cC][oO][vV][iI][dD]')) AS covid_titles_any_case,
    covid_titles_any_case / article_count AS covid_share
FROM (SELECT *, unnest(if(len(publishers) > 0, publishers, [NULL])) AS publisher FROM listed)
GROUP BY publish_month, publisher
