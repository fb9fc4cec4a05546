-- The smallest traveller attributes of each record id.
-- uses: arrival_records
SELECT
    imm_main_cic_id || '.0' AS imm_per_cic_id,
    imm_person_birth_year, imm_person_gender, imm_visatype
FROM arrival_records
QUALIFY 1 = row_number() OVER (
    PARTITION BY imm_main_cic_id ORDER BY imm_person_birth_year, imm_person_gender, imm_visatype
)
