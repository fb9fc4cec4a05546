-- The sizes, repeated rows and key problems of the raw record tables.
WITH arrival_rows AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT
            if(isnan(cicid), NULL, cicid) AS cicid,
            list_transform(
                [i94yr, i94mon, i94cit, i94visa, arrdate, depdate, i94mode, biryear],
                lambda number: if(isnan(number), NULL, number)
            ),
            i94port, i94addr, airline, fltno, gender, visatype
        FROM arrivals
    )
    GROUP BY ALL
),
article_rows AS (SELECT * EXCLUDE (received_at), count(*) AS copies FROM articles GROUP BY ALL),
city_rows AS (SELECT *, count(*) AS copies FROM city_demographics GROUP BY ALL),
keys (source_name, lacks_key, copies, versions) AS (
    SELECT 'arrivals', cicid IS NULL, sum(copies), count(*) FROM arrival_rows GROUP BY cicid
    UNION ALL
    SELECT 'articles', cord_uid IS NULL, sum(copies), count(*) FROM article_rows GROUP BY cord_uid
    UNION ALL
    SELECT 'city_demographics', (city || state_code || race) IS NULL, sum(copies), count(*)
    FROM city_rows
    GROUP BY city, state_code, race
)
SELECT
    source_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
    coalesce(sum(copies) FILTER (lacks_key), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT lacks_key) AS distinct_keys,
    count(*) FILTER (NOT lacks_key AND copies > 1) AS repeated_keys,
    count(*) FILTER (NOT lacks_key AND versions > 1) AS conflicting_keys
FROM (VALUES ('arrivals'), ('articles'), ('city_demographics')) AS sources (source_name)
LEFT JOIN keys USING (source_name)
GROUP BY ALL
