-- Every port, and every origin with its whole name.
-- uses: current_entries
SELECT lookup_name, code, label, state_code
FROM (
    SELECT
        'port' AS lookup_name,
        code,
        string_split(label, ', ')[1] AS label,
        string_split(label, ', ')[2] AS state_code,
        entry_no
    FROM current_entries WHERE format_name = 'i94prtl'
    UNION ALL
    SELECT 'origin', CAST(TRY_CAST(code AS INTEGER) AS VARCHAR), label, NULL, entry_no
    FROM current_entries WHERE format_name = 'i94cntyl' AND regexp_full_match(code, '[0-9]{1,7}')
)
QUALIFY 1 = row_number() OVER (PARTITION BY lookup_name, code ORDER BY entry_no)
