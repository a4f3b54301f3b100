SELECT * EXCLUDE (observed_at, received_at, fault)
FROM {{cleaning/feed_messages}}
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY track_id) AND fault IS NULL
