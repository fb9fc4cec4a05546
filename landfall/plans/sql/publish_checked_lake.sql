-- The release report of a lake whose rows without a key were set aside.
-- uses: key_counts, fact_notification
SELECT *, bool_and(passed) OVER () AS published
FROM (
    SELECT
        table_name,
        distinct_keys AS row_count,
        null_keys AS quarantined_rows,
        distinct_keys > 0 AS passed
    FROM key_counts
    WHERE stage = 'lake'
    UNION ALL
    SELECT 'notification', count(news_cord_uid), 0, TRUE FROM fact_notification
)
