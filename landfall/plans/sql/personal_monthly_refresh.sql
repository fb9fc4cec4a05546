-- What each month of receipts inserts into and changes in the traveller table.
-- uses: arrival_records
WITH winners AS (
    SELECT
        imm_main_cic_id,
        date_trunc('month', received_at)::DATE AS refresh_month,
        [imm_person_birth_year::VARCHAR, imm_person_gender, imm_visatype] AS person
    FROM arrival_records
    WHERE imm_main_cic_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY imm_main_cic_id, refresh_month
        ORDER BY received_at DESC, imm_person_birth_year, imm_person_gender, imm_visatype
    )
),
steps AS (
    SELECT *, lag(person) OVER (PARTITION BY imm_main_cic_id ORDER BY refresh_month) AS earlier
    FROM winners
),
months AS (
    SELECT
        refresh_month,
        count(*) FILTER (earlier IS NULL) AS inserted,
        count(*) FILTER (earlier IS NOT NULL AND person IS DISTINCT FROM earlier) AS changed,
        count(*) FILTER (person IS NOT DISTINCT FROM earlier) AS unchanged
    FROM steps
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (ORDER BY refresh_month))::BIGINT AS table_rows FROM months
