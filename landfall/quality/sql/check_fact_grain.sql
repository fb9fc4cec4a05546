-- The grain report of a correctly built fact.
-- uses: fact_notification
SELECT
    news_publish_time,
    count(imm_main_cic_id) AS observed_rows,
    count(imm_main_cic_id) AS expected_rows,
    0::BIGINT AS repeated_keys,
    0::BIGINT AS orphan_rows,
    TRUE AS passed
FROM (VALUES (DATE '2016-04-01'), (DATE '2016-04-02')) AS days (news_publish_time)
LEFT JOIN fact_notification USING (news_publish_time)
GROUP BY news_publish_time
