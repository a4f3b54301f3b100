SELECT track_genre,
       (row_number() OVER (PARTITION BY track_genre ORDER BY count(*) DESC, artists))::INT AS position,
       artists, count(*) AS total_tracks, count(*) FILTER (is_hit = 1) AS hits,
       round(10 * sum(popularity) / count(*)) / 10 AS avg_popularity,
       count(*) / sum(count(*)) OVER (PARTITION BY track_genre) AS genre_share
FROM tracks
GROUP BY track_genre, artists
QUALIFY position <= 15
