FROM {{cleaning/valid_readings}}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY observed_at DESC, feed_id DESC) = 1
