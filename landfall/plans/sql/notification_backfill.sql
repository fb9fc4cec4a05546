-- The fact by day and port, after April 2 to 7 were rebuilt with late data.
-- uses: notifications_as_received
SELECT
    news_publish_time,
    imm_port,
    count(*) AS notifications,
    count(DISTINCT imm_main_cic_id) AS travellers,
    count(DISTINCT news_cord_uid) AS article_count
FROM notifications_as_received
WHERE (seen_at = TIMESTAMP '2016-04-03 07:00' AND news_publish_time = DATE '2016-04-01')
    OR (isinf(seen_at) AND news_publish_time BETWEEN DATE '2016-04-02' AND DATE '2016-04-07')
GROUP BY ALL
