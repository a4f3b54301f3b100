SELECT artists, count(track_id) AS total_tracks,
       round_even(100 * sum(popularity) / count(*), 0) / 100 AS avg_popularity,
       row_number() OVER (ORDER BY total_tracks DESC, artists) AS position,
       ceil(position / 15)::BIGINT AS page
FROM tracks
GROUP BY artists
