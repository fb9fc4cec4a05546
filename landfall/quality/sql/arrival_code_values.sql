-- How often each coded column of the raw arrivals takes each value.
-- uses: arrival_records
SELECT column_name, code_value, count(*) AS row_count
FROM (
    SELECT
        unnest(['i94mode', 'i94visa', 'i94cit', 'i94port', 'i94addr', 'gender', 'visatype']),
        unnest([
            imm_model::VARCHAR, imm_visa::VARCHAR, imm_cntyl::VARCHAR, imm_port, imm_address,
            imm_person_gender, imm_visatype
        ])
    FROM arrival_records
) AS uses (column_name, code_value)
GROUP BY ALL
