-- A month of complete articles, matched with a wider range of city ages.
-- uses: arrivals_with_personal, dim_news, listed_ports, dim_demographics
SELECT
    imm_main_cic_id, imm_per_cic_id, news_cord_uid, cidemo_id,
    port_city AS value_of_imm_destination_city,
    news_title, news_abstract, news_publish_time, news_authors
FROM arrivals_with_personal
JOIN dim_news ON news_publish_time = imm_arrival_date
JOIN listed_ports USING (imm_port)
JOIN dim_demographics ON cidemo_state_code = port_state_code
WHERE imm_year = 2016
    AND news_publish_time BETWEEN DATE '2016-04-01' AND DATE '2016-05-01'
    AND news_title IS NOT NULL AND news_abstract IS NOT NULL
    AND cidemo_count >= 30000 AND cidemo_median_age >= 29.5 AND cidemo_median_age < 60.5
