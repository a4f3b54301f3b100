WITH genres AS (
    SELECT track_genre,
           if(regexp_matches(track_genre, 'indian|punjabi|desi|bollywood|bhangra'),
              'Indian/South Asian', 'Global') AS region,
           round(100 * sum(popularity) / count(*)) / 100 AS avg_popularity,
           round(avg(danceability), 3) AS avg_danceability, round(avg(energy), 3) AS avg_energy,
           round(avg(valence), 3) AS avg_valence, count(*) AS total_tracks
    FROM tracks GROUP BY track_genre HAVING count(*) >= 50)
FROM genres WHERE region <> 'Global'
UNION ALL
(FROM genres WHERE region = 'Global' ORDER BY avg_popularity DESC, track_genre LIMIT 10)
