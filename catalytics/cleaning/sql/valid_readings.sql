FROM {{cleaning/feed_messages}}
WHERE fault IS NULL AND track_id IS NOT NULL
