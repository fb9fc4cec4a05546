-- Each state's visitors by decade of age and gender.
-- uses: arrivals_with_personal, listed_states
SELECT
    state_code,
    CASE WHEN age BETWEEN 0 AND 110 THEN age // 10 * 10 END::INTEGER AS age_band,
    count(*) FILTER (imm_person_gender = 'M') AS male,
    count(*) FILTER (imm_person_gender = 'F') AS female,
    count(*) - male - female AS other_or_unknown,
    count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS share
FROM (SELECT *, year(imm_arrival_date) - imm_person_birth_year AS age FROM arrivals_with_personal)
JOIN listed_states ON state_code = imm_address
GROUP BY state_code, age_band
