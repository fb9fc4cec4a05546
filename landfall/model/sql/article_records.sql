-- Every raw article record, converted.
SELECT
    cord_uid AS news_cord_uid,
    source_x AS news_source,
    title AS news_title,
    license AS news_licence,
    abstract AS news_abstract,
    CASE WHEN publish_time NOT LIKE '0000%' THEN
        TRY_CAST(regexp_extract(publish_time, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS DATE)
    END AS news_publish_time,
    authors AS news_authors,
    url AS news_url,
    received_at
FROM articles
