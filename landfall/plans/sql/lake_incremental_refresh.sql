-- Each arrival after a refresh: ids delivered since the build take their newest version.
-- uses: arrival_records, article_records, listed_ports, demographics_weekly_merge
WITH versions AS (
    SELECT *, CASE WHEN received_at >= TIMESTAMP '2016-04-03' THEN received_at END AS refreshed_at
    FROM arrival_records
    WHERE imm_main_cic_id IS NOT NULL
),
stored_arrivals AS (
    FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY imm_main_cic_id
        ORDER BY refreshed_at DESC NULLS LAST, imm_year, imm_month, imm_cntyl, imm_visa, imm_port,
            imm_arrival_date
    )
),
stored_people AS (
    FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY imm_main_cic_id ORDER BY refreshed_at DESC NULLS LAST, imm_person_birth_year
    )
),
stored_news AS (
    SELECT *, CASE WHEN received_at >= TIMESTAMP '2016-04-03' THEN received_at END AS refreshed_at
    FROM article_records
    WHERE news_cord_uid IS NOT NULL OR received_at < TIMESTAMP '2016-04-03'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY news_cord_uid
        ORDER BY refreshed_at DESC NULLS LAST, news_source, news_title, news_licence, news_abstract,
            news_publish_time
    )
),
days AS (
    SELECT news_publish_time AS imm_arrival_date, count(*) AS published FROM stored_news GROUP BY ALL
),
states AS (
    SELECT cidemo_state_code AS port_state_code, count(*) AS city_rows
    FROM demographics_weekly_merge
    WHERE cidemo_count >= 30000 AND cidemo_median_age >= 29.5 AND cidemo_median_age < 31.5
    GROUP BY ALL
)
SELECT
    imm_main_cic_id,
    stored_arrivals.imm_arrival_date,
    stored_people.imm_person_birth_year,
    port_city,
    coalesce(published, 0) AS same_day_articles,
    CASE WHEN stored_arrivals.imm_month = 4
        AND stored_arrivals.imm_arrival_date BETWEEN DATE '2016-04-01' AND DATE '2016-04-02'
        THEN coalesce(published * city_rows, 0) ELSE 0
    END AS notifications
FROM stored_arrivals
LEFT JOIN listed_ports USING (imm_port)
LEFT JOIN days USING (imm_arrival_date)
LEFT JOIN states USING (port_state_code)
JOIN stored_people USING (imm_main_cic_id)
