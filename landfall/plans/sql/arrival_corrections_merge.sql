-- The newest version of each id, against the one stored before October 2016.
-- uses: ranked_arrival_versions
WITH stored AS (
    SELECT * EXCLUDE (received_at, place)
    FROM ranked_arrival_versions
    WHERE received_at < TIMESTAMP '2016-10-01'
    QUALIFY place = min(place) OVER (PARTITION BY imm_main_cic_id)
),
merged AS (SELECT * EXCLUDE (place) FROM ranked_arrival_versions WHERE place = 1),
same AS (SELECT * EXCLUDE (received_at) FROM merged INTERSECT SELECT * FROM stored)
SELECT
    *,
    CASE
        WHEN imm_main_cic_id IN (SELECT imm_main_cic_id FROM same) THEN 'unchanged'
        WHEN imm_main_cic_id IN (SELECT imm_main_cic_id FROM stored) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM merged
