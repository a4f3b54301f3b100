WITH old AS (FROM tracks WHERE track_id IS NOT NULL),
new AS (FROM {{cleaning/clean_tracks}} WHERE track_id IS NOT NULL),
compared AS (
    SELECT track_id, old.popularity AS old_popularity, new.popularity AS new_popularity,
           [field[1] FOR field IN [
                ('artists', old.artists IS DISTINCT FROM new.artists),
                ('album_name', old.album_name IS DISTINCT FROM new.album_name),
                ('track_name', old.track_name IS DISTINCT FROM new.track_name),
                ('popularity', old.popularity IS DISTINCT FROM new.popularity),
                ('duration_ms', old.duration_ms IS DISTINCT FROM new.duration_ms),
                ('explicit', old.explicit IS DISTINCT FROM new.explicit),
                ('danceability', old.danceability IS DISTINCT FROM new.danceability),
                ('energy', old.energy IS DISTINCT FROM new.energy),
                ('key', old.key IS DISTINCT FROM new.key),
                ('loudness', old.loudness IS DISTINCT FROM new.loudness),
                ('mode', old.mode IS DISTINCT FROM new.mode),
                ('speechiness', old.speechiness IS DISTINCT FROM new.speechiness),
                ('acousticness', old.acousticness IS DISTINCT FROM new.acousticness),
                ('instrumentalness', old.instrumentalness IS DISTINCT FROM new.instrumentalness),
                ('liveness', old.liveness IS DISTINCT FROM new.liveness),
                ('valence', old.valence IS DISTINCT FROM new.valence),
                ('tempo', old.tempo IS DISTINCT FROM new.tempo),
                ('time_signature', old.time_signature IS DISTINCT FROM new.time_signature),
                ('track_genre', old.track_genre IS DISTINCT FROM new.track_genre)]
            IF field[2]] AS differing
    FROM old FULL JOIN new USING (track_id))
SELECT track_id,
       CASE WHEN old_popularity IS NULL THEN 'added' WHEN new_popularity IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', differing, []) AS changed_columns, old_popularity, new_popularity
FROM compared
WHERE len(differing) > 0
