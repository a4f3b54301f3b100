SELECT track_id,
       [danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness,
        valence, tempo, duration_min, explicit, key, mode, time_signature] AS features,
       is_hit
FROM tracks
WHERE track_id IS NOT NULL AND list_count(features) = 14
