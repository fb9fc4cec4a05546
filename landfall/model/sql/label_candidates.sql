-- The entries that qualify for each lookup table, repeated codes included.
-- uses: current_entries
WITH entries AS (
    SELECT
        *,
        string_split(label, ', ') AS pieces,
        CASE WHEN regexp_full_match(code, '[0-9]{1,7}')
            THEN CAST(TRY_CAST(code AS INTEGER) AS VARCHAR)
        END AS number
    FROM current_entries
)
SELECT
    'imm_destination_city' AS table_name,
    code, pieces[1] AS label, pieces[2] AS state_code, entry_no
FROM entries WHERE format_name = 'i94prtl' AND len(pieces) > 1
UNION ALL
SELECT 'imm_city_res_label', number, pieces[2], NULL, entry_no
FROM entries WHERE format_name = 'i94cntyl' AND len(pieces) > 1
UNION ALL
SELECT 'imm_travel_code', number, label, NULL, entry_no FROM entries WHERE format_name = 'i94model'
UNION ALL
SELECT 'imm_address', code, label, NULL, entry_no FROM entries WHERE format_name = 'i94addrl'
UNION ALL
SELECT 'imm_visa', code, label, NULL, 1
FROM (VALUES ('1', 'Business'), ('2', 'Pleasure'), ('3', 'Student')) AS visas (code, label)
