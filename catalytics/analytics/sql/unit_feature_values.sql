SELECT is_hit, feature, value
FROM tracks
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    danceability, energy, valence, acousticness, speechiness, instrumentalness, liveness))
