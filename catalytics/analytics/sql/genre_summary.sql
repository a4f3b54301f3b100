SELECT track_genre, total_tracks, avg_popularity, avg_danceability, avg_energy, hit_rate
FROM {{analytics/genre_measures}}
