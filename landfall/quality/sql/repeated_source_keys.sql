-- The ids that were delivered more than once.
-- uses: arrival_records
SELECT source_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'arrivals', imm_main_cic_id::VARCHAR FROM arrival_records
    UNION ALL
    SELECT 'articles', cord_uid FROM articles
) AS keys (source_name, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
