-- Each pair of traveller and article, as the first of three morning runs to find it saw it.
-- uses: notifications_as_received
SELECT imm_main_cic_id, news_cord_uid, seen_at::DATE AS run_date, news_publish_time, imm_port
FROM notifications_as_received
WHERE isfinite(seen_at) AND news_publish_time BETWEEN DATE '2016-04-01' AND DATE '2016-04-02'
QUALIFY 1 = row_number() OVER (PARTITION BY imm_main_cic_id, news_cord_uid ORDER BY seen_at)
