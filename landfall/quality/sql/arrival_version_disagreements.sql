-- For each column, the ids whose newest version differs from their smallest.
-- uses: dim_arrival, stream_arrival_updates
WITH built AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_arrival)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (imm_main_cic_id))))
),
newest AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stream_arrival_updates)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (imm_main_cic_id))))
),
declared (column_name) AS (
    VALUES ('imm_year'), ('imm_month'), ('imm_cntyl'), ('imm_visa'), ('imm_port'),
        ('imm_arrival_date'), ('imm_departure_date'), ('imm_model'), ('imm_address'),
        ('imm_airline'), ('imm_flight_no')
)
SELECT
    column_name,
    count(latest) FILTER (kept IS NULL) AS filled,
    count(kept) FILTER (latest IS NULL) AS cleared,
    count(*) FILTER (kept <> latest) AS changed
FROM declared
LEFT JOIN (
    SELECT column_name, built.value AS kept, newest.value AS latest
    FROM built JOIN newest USING (imm_main_cic_id, column_name)
) USING (column_name)
GROUP BY ALL
