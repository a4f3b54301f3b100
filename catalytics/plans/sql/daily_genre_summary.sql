-- The whole catalogue is rebuilt for every day.
WITH days AS (SELECT DISTINCT make_timestamp(epoch_us(received_at))::DATE AS as_of FROM track_feed),
versions AS (
    SELECT track_id, track_genre, popularity, is_hit, observed_at, feed_id,
           make_timestamp(epoch_us(received_at))::DATE AS known_from
    FROM {{cleaning/valid_readings}}
    UNION ALL
    SELECT track_id, track_genre, popularity, is_hit, NULL, NULL, DATE '-infinity'
    FROM tracks WHERE track_id IS NOT NULL)
SELECT as_of, track_genre, count(*) AS total_tracks,
       round_even(1000 * sum(popularity) / count(*), 0) / 1000 AS avg_popularity,
       round_even(1000 * sum(is_hit) / count(*), 0) / 1000 AS hit_rate
FROM (FROM days JOIN versions ON known_from <= as_of
      QUALIFY row_number() OVER (PARTITION BY as_of, track_id
                                 ORDER BY observed_at DESC NULLS LAST, feed_id DESC) = 1)
GROUP BY as_of, track_genre
