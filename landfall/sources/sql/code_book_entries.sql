-- The code and label of every entry of every code book.
WITH books AS (
    SELECT
        edition_id,
        regexp_extract_all(
            regexp_replace(replace(content, chr(9), ''), '(?s)(''[^''\n]*'')|/\*.*?\*/', '\1', 'g'),
            '(?i)\bvalue\s+\$?\w+(?:''[^''\n]*''|[^;''])*;'
        ) AS blocks
    FROM code_books
),
blocks AS (
    SELECT edition_id, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS block_no
    FROM books
),
bodies AS (
    SELECT
        edition_id,
        block_no,
        lower(regexp_extract(block, '(?i)^value\s+\$?(\w+)', 1)) AS format_name,
        string_split(regexp_replace(block[:-2], '(?i)^value\s+\$?\w+[^\n]*', ''), chr(10)) AS lines
    FROM blocks
),
lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM bodies
),
entries AS (
    SELECT
        *,
        regexp_extract(
            line,
            '^\s*((?:''[^'']*'')+|[^''=\s][^''=]*)\s*=\s*((?:''[^'']*'')+)\s*$',
            ['code', 'label']
        ) AS entry
    FROM lines
)
SELECT
    edition_id,
    CAST(row_number() OVER (PARTITION BY edition_id ORDER BY block_no, line_no) AS INTEGER)
        AS entry_no,
    format_name,
    trim(replace(entry.code, '''', ''), ' ') AS code,
    trim(replace(entry.label, '''', ''), ' ') AS label
FROM entries
WHERE entry.label <> ''
