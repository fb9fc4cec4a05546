-- The key of every row that feeds the nine dimensions, as text.
-- uses: arrival_records, city_records, label_candidates
SELECT table_name, code AS key FROM label_candidates
UNION ALL SELECT 'df_immigration_personal', imm_main_cic_id::VARCHAR FROM arrival_records
UNION ALL SELECT 'immigration_main_information', imm_main_cic_id::VARCHAR FROM arrival_records
UNION ALL SELECT 'news_article_data', cord_uid FROM articles
UNION ALL SELECT 'us_cities_demographics_data', city_records::VARCHAR FROM city_records
