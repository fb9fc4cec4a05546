-- The key of every row of the nine dimensions, as text.
-- uses: dim_personal, dim_arrival, dim_news, dim_demographics, dim_labels
SELECT table_name, code AS key FROM dim_labels
UNION ALL SELECT 'df_immigration_personal', imm_per_cic_id FROM dim_personal
UNION ALL SELECT 'immigration_main_information', imm_main_cic_id::VARCHAR FROM dim_arrival
UNION ALL SELECT 'news_article_data', news_cord_uid FROM dim_news
UNION ALL SELECT 'us_cities_demographics_data', cidemo_id::VARCHAR FROM dim_demographics
