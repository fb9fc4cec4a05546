-- The versions of each record id, numbered from the newest.
-- uses: arrival_records
SELECT
    * EXCLUDE (imm_person_birth_year, imm_person_gender, imm_visatype),
    row_number() OVER (
        PARTITION BY imm_main_cic_id
        ORDER BY received_at DESC, imm_year, imm_month, imm_cntyl, imm_visa, imm_port,
            imm_arrival_date, imm_departure_date, imm_model, imm_address, imm_airline, imm_flight_no
    ) AS place
FROM arrival_records
WHERE imm_main_cic_id IS NOT NULL
