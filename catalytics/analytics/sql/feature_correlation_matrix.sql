WITH cells AS (
    SELECT track_id, name, value
    FROM (SELECT * REPLACE (popularity::DOUBLE AS popularity) FROM tracks)
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        danceability, energy, valence, acousticness, speechiness, instrumentalness, liveness,
        popularity, tempo, loudness)))
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
       round_even(nullif(corr(a.value, b.value), 'NaN'), 2) AS r
FROM cells AS a JOIN cells AS b ON a.track_id IS NOT DISTINCT FROM b.track_id
GROUP BY a.name, b.name
