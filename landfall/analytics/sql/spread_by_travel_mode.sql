-- The travel modes that brought notified travellers to each state on each day.
-- uses: fact_notification, listed_states, listed_modes
SELECT DISTINCT
    news_publish_time,
    imm_year,
    imm_month,
    travel_mode AS value_of_imm_travel_code,
    state_name AS value_of_imm_address
FROM fact_notification
JOIN listed_states ON state_code = value_of_alias_imm_destination_city
JOIN listed_modes USING (imm_model)
