-- Whether each dimension has rows and no null key.
-- uses: key_counts
SELECT table_name, row_count, null_keys, row_count > 0 AND null_keys = 0 AS passed
FROM key_counts
WHERE stage = 'lake'
