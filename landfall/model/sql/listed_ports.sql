-- The ports of the current code book.
-- uses: dim_labels
SELECT code AS imm_port, label AS port_city, state_code AS port_state_code
FROM dim_labels
WHERE table_name = 'imm_destination_city'
