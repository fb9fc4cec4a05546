-- The states of the current code book.
-- uses: dim_labels
SELECT code AS state_code, label AS state_name FROM dim_labels WHERE table_name = 'imm_address'
