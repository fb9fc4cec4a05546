-- The key values that each dimension, and the source of each large one, repeats.
-- uses: key_counts
SELECT
    table_name, stage, repeated_keys AS observed, 0::BIGINT AS expected, repeated_keys = 0 AS passed
FROM key_counts
WHERE stage = 'lake' OR table_name IN (
    'df_immigration_personal', 'immigration_main_information', 'news_article_data'
)
