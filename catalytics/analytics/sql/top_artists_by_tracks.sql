SELECT (row_number() OVER (ORDER BY count(*) DESC, artists))::INT AS position, artists,
       count(*) AS total_tracks, round(10 * sum(popularity) / count(*)) / 10 AS avg_popularity
FROM tracks
GROUP BY artists
QUALIFY position <= 15
