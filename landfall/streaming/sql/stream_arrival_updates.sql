-- The newest version of each record id.
-- uses: ranked_arrival_versions
SELECT * EXCLUDE (place) FROM ranked_arrival_versions WHERE place = 1
