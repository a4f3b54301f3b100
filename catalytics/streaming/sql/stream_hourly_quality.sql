SELECT date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS hour_start,
       count(*) AS messages, sum(copies - 1)::BIGINT AS resent,
       count(*) FILTER (epoch_us(received_at) - epoch_us(observed_at) > 3600000000) AS late,
       count(*) FILTER (fault = 'null_critical') AS null_critical,
       count(*) FILTER (fault = 'zero_duration') AS zero_duration,
       count(*) FILTER (fault = 'too_long') AS too_long,
       count(*) FILTER (fault IS NULL) AS passed
FROM {{cleaning/feed_messages}}
JOIN (SELECT feed_id, count(*) AS copies FROM track_feed GROUP BY feed_id) USING (feed_id)
GROUP BY hour_start
