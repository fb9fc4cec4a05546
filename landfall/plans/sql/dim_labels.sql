-- The five lookup tables as one list.
-- uses: label_candidates
SELECT table_name, code, label, state_code
FROM label_candidates
QUALIFY 1 = row_number() OVER (PARTITION BY table_name, code ORDER BY entry_no)
