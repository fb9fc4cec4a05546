-- The raw arrivals that break a rule, with every rule they break.
-- uses: arrival_records, listed_ports
SELECT
    imm_main_cic_id,
    imm_port,
    imm_arrival_date,
    received_at,
    concat_ws(
        ',',
        CASE WHEN imm_main_cic_id IS NULL THEN 'no_id' END,
        CASE
            WHEN imm_arrival_date IS NULL THEN 'no_arrival_date'
            WHEN imm_year IS DISTINCT FROM year(imm_arrival_date)
                OR imm_month IS DISTINCT FROM month(imm_arrival_date) THEN 'wrong_period'
        END,
        CASE WHEN imm_departure_date < imm_arrival_date THEN 'early_departure' END,
        CASE WHEN year(imm_arrival_date) - imm_person_birth_year NOT BETWEEN 0 AND 110
            THEN 'bad_birth_year'
        END,
        CASE WHEN port_city IS NULL THEN 'unknown_port' END
    ) AS reasons
FROM arrival_records LEFT JOIN listed_ports USING (imm_port)
WHERE reasons <> ''
