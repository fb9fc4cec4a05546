-- Each port with the demographic rows of its state that qualify for notifications.
-- uses: listed_ports, dim_demographics
SELECT *
FROM listed_ports
JOIN dim_demographics ON cidemo_state_code = port_state_code
WHERE cidemo_count >= 30000 AND cidemo_median_age >= 29.5 AND cidemo_median_age < 31.5
