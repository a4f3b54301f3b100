SELECT * REPLACE (
           if(isnan(danceability), NULL, danceability) AS danceability,
           if(isnan(energy), NULL, energy) AS energy,
           if(isnan(loudness), NULL, loudness) AS loudness,
           if(isnan(speechiness), NULL, speechiness) AS speechiness,
           if(isnan(acousticness), NULL, acousticness) AS acousticness,
           if(isnan(instrumentalness), NULL, instrumentalness) AS instrumentalness,
           if(isnan(liveness), NULL, liveness) AS liveness,
           if(isnan(valence), NULL, valence) AS valence,
           if(isnan(tempo), NULL, tempo) AS tempo)
FROM raw_tracks
WHERE row_no IN (SELECT min(row_no) FROM raw_tracks GROUP BY track_id)
