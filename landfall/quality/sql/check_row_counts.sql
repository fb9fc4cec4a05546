-- Each dimension's rows against the distinct keys of its source.
-- uses: key_counts
SELECT
    table_name,
    source.row_count AS source_rows,
    source.distinct_keys + least(source.null_keys, 1) AS expected,
    lake.row_count AS observed,
    observed = expected AS passed
FROM key_counts AS source JOIN key_counts AS lake USING (table_name)
WHERE source.stage = 'source' AND lake.stage = 'lake'
