SELECT (row_number() OVER (ORDER BY track_genre))::INT AS position, track_genre
FROM tracks
GROUP BY track_genre
