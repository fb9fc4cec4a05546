-- Each piece of a compound label after the first.
-- uses: code_book_entries
SELECT *
FROM (
    SELECT
        edition_id,
        entry_no,
        CAST(generate_subscripts(string_split(label, ', '), 1) AS INTEGER) AS piece_no,
        format_name,
        code,
        split_part(label, ', ', 1) AS first_piece,
        unnest(string_split(label, ', ')) AS piece
    FROM code_book_entries
)
WHERE piece_no > 1
