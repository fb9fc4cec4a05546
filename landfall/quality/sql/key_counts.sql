-- For each dimension and stage, its rows and its null, distinct and repeated keys.
-- uses: dimension_keys, source_keys
WITH declared AS (
    SELECT table_name, unnest(['lake', 'source']) AS stage
    FROM (
        VALUES ('df_immigration_personal'), ('immigration_main_information'), ('news_article_data'),
            ('us_cities_demographics_data'), ('imm_city_res_label'), ('imm_destination_city'),
            ('imm_travel_code'), ('imm_address'), ('imm_visa')
    ) AS tables (table_name)
),
uses AS (
    SELECT table_name, 'lake' AS stage, key, count(*) AS copies FROM dimension_keys GROUP BY ALL
    UNION ALL
    SELECT table_name, 'source', key, count(*) FROM source_keys GROUP BY ALL
)
SELECT
    table_name,
    stage,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    count(key) AS distinct_keys,
    count(key) FILTER (copies > 1) AS repeated_keys
FROM declared LEFT JOIN uses USING (table_name, stage)
GROUP BY ALL
