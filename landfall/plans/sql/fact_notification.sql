-- April's arrivals with their day's articles and the demographic rows of their port's state.
-- uses: arrivals_with_personal, dim_news, port_city_rows
SELECT
    travellers.*,
    dim_news.*,
    cities.* EXCLUDE (imm_port, port_city, port_state_code),
    cities.imm_port AS code_of_imm_destination_city,
    port_city AS value_of_imm_destination_city,
    port_state_code AS value_of_alias_imm_destination_city
FROM arrivals_with_personal AS travellers
JOIN dim_news ON news_publish_time = imm_arrival_date
JOIN port_city_rows AS cities ON cities.imm_port = travellers.imm_port
WHERE imm_month = 4 AND news_publish_time BETWEEN DATE '2016-04-01' AND DATE '2016-04-02'
