-- April's notifications as they stood on three mornings, and with everything received.
-- uses: arrival_records, article_records, port_city_rows
WITH moments (seen_at) AS (
    VALUES (TIMESTAMP '2016-04-02 07:00'), (TIMESTAMP '2016-04-03 07:00'),
        (TIMESTAMP '2016-04-04 07:00'), (TIMESTAMP 'infinity')
),
travellers AS (
    SELECT * FROM arrival_records JOIN moments ON received_at < seen_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seen_at, imm_main_cic_id
        ORDER BY imm_year, imm_month, imm_cntyl, imm_visa, imm_port, imm_arrival_date
    )
),
news AS (
    SELECT * FROM article_records JOIN moments ON received_at < seen_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seen_at, news_cord_uid
        ORDER BY news_source, news_title, news_licence, news_abstract, news_publish_time
    )
)
SELECT news.seen_at, imm_main_cic_id, imm_port, news_cord_uid, news_publish_time
FROM travellers
JOIN news ON news.seen_at = travellers.seen_at AND news_publish_time = imm_arrival_date
JOIN port_city_rows USING (imm_port)
WHERE imm_main_cic_id IS NOT NULL AND imm_month = 4
