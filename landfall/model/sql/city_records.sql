-- Every raw demographic row, converted.
SELECT
    city AS cidemo_city,
    state_name AS cidemo_state,
    CASE WHEN regexp_full_match(median_age, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        AND isfinite(TRY_CAST(median_age AS FLOAT))
        THEN TRY_CAST(median_age AS FLOAT)
    END AS cidemo_median_age,
    CASE WHEN regexp_full_match(total_population, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(split_part(total_population, '.', 1) AS INTEGER)
    END AS cidemo_total_population,
    state_code AS cidemo_state_code,
    CASE WHEN regexp_full_match(race_count, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(split_part(race_count, '.', 1) AS INTEGER)
    END AS cidemo_count
FROM city_demographics
