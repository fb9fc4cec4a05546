-- The outbreak articles of the day of every version of every reachable arrival.
-- uses: arrival_records, dim_news, port_city_rows
SELECT DISTINCT imm_main_cic_id, imm_port, news_cord_uid, news_publish_time, news_title, port_city
FROM arrival_records
JOIN port_city_rows USING (imm_port)
JOIN dim_news ON news_publish_time = imm_arrival_date
WHERE imm_main_cic_id IS NOT NULL AND news_cord_uid IS NOT NULL AND contains(news_title, 'covid')
