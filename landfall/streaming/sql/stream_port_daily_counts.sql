-- The distinct travellers of each port and day, among the records that came in time.
-- uses: arrival_records
SELECT
    imm_arrival_date,
    imm_port,
    count(DISTINCT imm_main_cic_id) AS travellers,
    max(received_at) AS last_received_at
FROM arrival_records
WHERE imm_main_cic_id IS NOT NULL AND received_at < imm_arrival_date + INTERVAL 72 HOURS
GROUP BY ALL
