-- The rows and defects of each day of receipt.
-- uses: arrival_records, listed_ports
SELECT
    received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) - count(imm_main_cic_id) AS null_ids,
    count(*) - count(imm_arrival_date) AS undated_rows,
    count(*) - count(port_city) AS unknown_ports,
    count(*) FILTER (received_at >= imm_arrival_date + INTERVAL 72 HOURS) AS late_rows
FROM arrival_records LEFT JOIN listed_ports USING (imm_port)
GROUP BY ALL
