SELECT track_genre, feature, count(value) AS pair_rows, nullif(corr(value, popularity), 'NaN') AS r,
       (row_number() OVER (PARTITION BY track_genre ORDER BY abs(r) DESC NULLS LAST, feature))::INT
           AS position
FROM tracks
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    danceability, energy, valence, acousticness, speechiness, instrumentalness, liveness, tempo,
    loudness))
GROUP BY track_genre, feature
HAVING count(*) >= 50
