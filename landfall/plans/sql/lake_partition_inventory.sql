-- The rows in each partition of the three partitioned dimensions.
-- uses: dim_personal, dim_arrival, dim_news
SELECT table_name, partition_value, count(*) AS row_count
FROM (
    SELECT 'df_immigration_personal', coalesce(imm_person_birth_year::VARCHAR, 'null')
    FROM dim_personal
    UNION ALL
    SELECT
        'immigration_main_information',
        coalesce(imm_year::VARCHAR, 'null') || '/' || coalesce(imm_month::VARCHAR, 'null')
    FROM dim_arrival
    UNION ALL
    SELECT 'news_article_data', coalesce(news_publish_time::VARCHAR, 'null') FROM dim_news
) AS placed (table_name, partition_value)
GROUP BY ALL
