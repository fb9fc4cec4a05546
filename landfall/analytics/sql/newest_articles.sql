-- The twenty newest labelled articles.
-- uses: news_training_labels
SELECT * FROM news_training_labels ORDER BY news_publish_time DESC, news_cord_uid LIMIT 20
