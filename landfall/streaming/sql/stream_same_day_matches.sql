-- The travellers and outbreak articles of one day that both landed within 72 hours of its start.
-- uses: arrival_records, article_records
SELECT DISTINCT imm_main_cic_id, news_cord_uid, imm_arrival_date AS match_date
FROM arrival_records AS arrival
JOIN article_records AS article ON news_publish_time = imm_arrival_date
WHERE imm_main_cic_id IS NOT NULL AND news_cord_uid IS NOT NULL AND contains(news_title, 'covid')
    AND least(arrival.received_at, article.received_at) >= imm_arrival_date
    AND greatest(arrival.received_at, article.received_at) < imm_arrival_date + INTERVAL 72 HOURS
