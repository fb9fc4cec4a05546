-- The distinct city rows, keyed by a hash of their values.
-- uses: city_records
SELECT
    *,
    CAST('0x' || md5(array_to_string(list_transform(
        [
            cidemo_city, cidemo_state, cidemo_median_age::VARCHAR,
            cidemo_total_population::VARCHAR, cidemo_state_code, cidemo_count::VARCHAR
        ],
        lambda text: coalesce(length(text) || ':' || text, '')
    ), '|'))[:15] AS BIGINT) AS cidemo_id
FROM (SELECT DISTINCT * FROM city_records)
