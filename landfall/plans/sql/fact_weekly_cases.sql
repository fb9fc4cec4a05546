-- The last usable report of each area and week.
SELECT area_kind, area_code, week_start, new_cases, population
FROM (
    SELECT 'state' AS area_kind, state_code AS area_code, * FROM state_cases
    UNION ALL BY NAME
    SELECT 'origin' AS area_kind, CAST(origin_code AS VARCHAR) AS area_code, * FROM origin_cases
)
WHERE area_code IS NOT NULL AND new_cases >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY area_kind, area_code, week_start ORDER BY received_at DESC, report_id DESC
)
