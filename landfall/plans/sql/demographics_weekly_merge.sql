-- The city rows after all revisions.
-- uses: dim_demographics
WITH readable AS (
    SELECT
        city,
        state_code,
        (effective_on, revision_id) AS priority,
        CASE WHEN regexp_full_match(median_age, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(median_age AS FLOAT)
        END AS age,
        CASE WHEN regexp_full_match(total_population, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(split_part(total_population, '.', 1) AS INTEGER)
        END AS people
    FROM demographic_revisions
),
latest AS (
    SELECT
        city,
        state_code,
        first(age ORDER BY priority DESC) FILTER (isfinite(age)) AS age,
        first(people ORDER BY priority DESC) FILTER (people IS NOT NULL) AS people
    FROM readable
    GROUP BY ALL
)
SELECT
    cities.* REPLACE (
        coalesce(age, cidemo_median_age) AS cidemo_median_age,
        coalesce(people, cidemo_total_population) AS cidemo_total_population
    ),
    (age IS NOT NULL AND age IS DISTINCT FROM cities.cidemo_median_age)
    OR (people IS NOT NULL AND people IS DISTINCT FROM cities.cidemo_total_population) AS revised
FROM dim_demographics AS cities
LEFT JOIN latest ON city = cidemo_city AND state_code = cidemo_state_code
