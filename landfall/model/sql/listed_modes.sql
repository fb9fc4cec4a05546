-- The travel modes of the current code book.
-- uses: dim_labels
SELECT TRY_CAST(code AS INTEGER) AS imm_model, label AS travel_mode
FROM dim_labels
WHERE table_name = 'imm_travel_code'
