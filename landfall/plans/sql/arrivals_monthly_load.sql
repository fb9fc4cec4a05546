-- The smallest version of each record id within its reporting month.
-- uses: arrival_records
SELECT * EXCLUDE (imm_person_birth_year, imm_person_gender, imm_visatype, received_at)
FROM arrival_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY imm_year, imm_month, imm_main_cic_id
    ORDER BY imm_cntyl, imm_visa, imm_port, imm_arrival_date, imm_departure_date, imm_model,
        imm_address, imm_airline, imm_flight_no
)
