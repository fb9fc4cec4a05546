-- The article ids that chains of shared addresses connect.
WITH RECURSIVE listings AS (
    SELECT DISTINCT cord_uid, trim(unnest(string_split(url, ';')), ' ') AS address
    FROM articles
    WHERE cord_uid IS NOT NULL
),
connected (news_cord_uid, other) AS (
    SELECT DISTINCT cord_uid, cord_uid FROM articles WHERE cord_uid IS NOT NULL
    UNION
    SELECT news_cord_uid, far.cord_uid
    FROM connected
    JOIN listings AS near ON near.cord_uid = other AND near.address <> ''
    JOIN listings AS far ON far.address = near.address
)
SELECT news_cord_uid, min(other) AS group_uid, count(*) AS group_size FROM connected GROUP BY ALL
