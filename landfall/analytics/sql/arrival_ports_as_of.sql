-- Each arrival's port as the code book in force on its day names it.
-- uses: dim_arrival, code_book_entries
WITH editions AS (SELECT issued_on, max(edition_id) AS edition_id FROM code_books GROUP BY ALL),
ports AS (
    SELECT edition_id, code AS imm_port, string_split(arg_min(label, entry_no), ', ') AS pieces
    FROM code_book_entries
    WHERE format_name = 'i94prtl' AND contains(label, ', ')
    GROUP BY ALL
)
SELECT
    imm_main_cic_id, imm_arrival_date, imm_port, edition_id,
    pieces[1] AS port_city,
    pieces[2] AS port_state_code
FROM dim_arrival
ASOF LEFT JOIN editions ON imm_arrival_date >= issued_on
LEFT JOIN ports USING (edition_id, imm_port)
