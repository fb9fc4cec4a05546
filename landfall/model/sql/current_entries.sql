-- The entries of the code book issued last.
-- uses: code_book_entries
SELECT *
FROM code_book_entries
WHERE edition_id = (
    SELECT edition_id FROM code_books ORDER BY issued_on DESC, edition_id DESC LIMIT 1
)
