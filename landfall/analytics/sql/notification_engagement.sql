-- The notifications of each article, and how many were opened and clicked.
-- uses: traveller_inbox
WITH sent AS (
    SELECT imm_main_cic_id, imm_arrival_date, unnest(article_ids) AS news_cord_uid
    FROM traveller_inbox
)
SELECT
    news_cord_uid,
    imm_arrival_date AS news_publish_time,
    count(DISTINCT imm_main_cic_id) AS notified,
    count(DISTINCT cicid) AS opened,
    count(DISTINCT cicid) FILTER (action = 'click') AS clicked,
    count(DISTINCT cicid) / count(DISTINCT imm_main_cic_id) AS open_rate
FROM sent
LEFT JOIN article_opens ON cicid = imm_main_cic_id AND cord_uid = news_cord_uid
GROUP BY ALL
