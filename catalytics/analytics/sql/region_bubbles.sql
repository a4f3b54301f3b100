WITH genres AS (
    SELECT track_genre,
           if(regexp_matches(track_genre, 'indian|punjabi|desi|bollywood|bhangra'),
              'Indian/South Asian', 'Global') AS region,
           avg_popularity, avg_danceability, avg_energy, avg_valence, total_tracks
    FROM {{analytics/genre_measures}} WHERE total_tracks >= 50)
FROM genres WHERE region <> 'Global'
UNION ALL
(FROM genres WHERE region = 'Global' ORDER BY avg_popularity DESC, track_genre LIMIT 15)
