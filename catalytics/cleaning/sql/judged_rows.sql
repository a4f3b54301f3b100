-- Every row of the relation "incoming" in the catalogue's form, with its fault if it has one.
SELECT * REPLACE (
           if(popularity IS NULL, NULL, least(greatest(popularity, 0), 100)) AS popularity,
           explicit::INT AS explicit,
           if(NOT isnan(danceability), least(greatest(danceability, 0), 1), NULL) AS danceability,
           if(NOT isnan(energy), least(greatest(energy, 0), 1), NULL) AS energy,
           if(NOT isnan(loudness), loudness, NULL) AS loudness,
           if(NOT isnan(speechiness), least(greatest(speechiness, 0), 1), NULL) AS speechiness,
           if(NOT isnan(acousticness), least(greatest(acousticness, 0), 1), NULL) AS acousticness,
           if(NOT isnan(instrumentalness), least(greatest(instrumentalness, 0), 1), NULL)
               AS instrumentalness,
           if(NOT isnan(liveness), least(greatest(liveness, 0), 1), NULL) AS liveness,
           if(NOT isnan(valence), least(greatest(valence, 0), 1), NULL) AS valence,
           if(NOT isnan(tempo), tempo, NULL) AS tempo,
           regexp_replace(lower(track_genre), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               AS track_genre),
       round_even(duration_ms / 600, 0) / 100 AS duration_min,
       (popularity >= 70)::INT AS is_hit,
       CASE WHEN track_name IS NULL OR artists IS NULL OR track_genre IS NULL OR popularity IS NULL
                THEN 'null_critical'
            WHEN coalesce(duration_ms, 0) <= 0 THEN 'zero_duration'
            WHEN duration_ms > 900000 THEN 'too_long' END AS fault
FROM incoming
