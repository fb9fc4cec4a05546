-- The latest outbreak article at the arrival of each traveller who moves on.
-- uses: routed_arrivals, dim_news
SELECT routed_arrivals.*, news_cord_uid, news_title, news_publish_time
FROM routed_arrivals
LEFT JOIN (FROM dim_news WHERE news_cord_uid IS NOT NULL AND contains(news_title, 'covid'))
    ON news_publish_time <= imm_arrival_date
WHERE imm_main_cic_id IS NOT NULL AND imm_arrival_date IS NOT NULL AND from_state <> to_state
QUALIFY 1 = row_number() OVER (
    PARTITION BY imm_main_cic_id ORDER BY news_publish_time DESC, news_cord_uid
)
