-- The codes that each edition adds, removes or relabels.
-- uses: code_book_entries
WITH firsts AS (
    SELECT edition_id, format_name, code, arg_min(label, entry_no) AS label
    FROM code_book_entries
    GROUP BY ALL
),
editions AS (
    SELECT edition_id, lead(edition_id) OVER (ORDER BY issued_on, edition_id) AS next_id
    FROM code_books
),
earlier AS (
    SELECT next_id AS edition_id, format_name, code, label
    FROM firsts JOIN editions USING (edition_id)
    WHERE next_id IS NOT NULL
)
SELECT
    edition_id,
    format_name,
    code,
    CASE
        WHEN earlier.label IS NULL THEN 'added'
        WHEN firsts.label IS NULL THEN 'removed'
        ELSE 'relabelled'
    END AS change_type,
    earlier.label AS old_label,
    firsts.label AS new_label
FROM earlier FULL JOIN firsts USING (edition_id, format_name, code)
WHERE earlier.label IS DISTINCT FROM firsts.label
