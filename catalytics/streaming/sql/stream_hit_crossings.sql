SELECT feed_id, track_id, make_timestamp(epoch_us(observed_at)) AS observed_at,
       lag(popularity) OVER in_order AS previous_popularity, popularity,
       if(is_hit = 1, 'up', 'down') AS direction
FROM {{cleaning/valid_readings}}
WINDOW in_order AS (PARTITION BY track_id ORDER BY observed_at, feed_id)
QUALIFY is_hit <> lag(is_hit) OVER in_order
