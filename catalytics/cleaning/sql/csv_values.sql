-- Each non-empty CSV record with its fields both as text (f) and typed.
SELECT record_no, file_name, record, field_count, f,
       whole[1] AS row_no, f[2] AS track_id, f[3] AS artists, f[4] AS album_name, f[5] AS track_name,
       TRY_CAST(whole[6] AS INT) AS popularity, whole[7] AS duration_ms,
       CASE lower(f[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS explicit,
       number[9] AS danceability, number[10] AS energy, TRY_CAST(whole[11] AS INT) AS key,
       number[12] AS loudness, TRY_CAST(whole[13] AS INT) AS mode, number[14] AS speechiness,
       number[15] AS acousticness, number[16] AS instrumentalness, number[17] AS liveness,
       number[18] AS valence, number[19] AS tempo, TRY_CAST(whole[20] AS INT) AS time_signature,
       f[21] AS track_genre
FROM (SELECT *,
             [if(regexp_full_match(v, '[+-]?\d+'), TRY_CAST(v AS BIGINT), NULL) FOR v IN f] AS whole,
             [if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(v AS DOUBLE)), TRY_CAST(v AS DOUBLE), NULL) FOR v IN f] AS number
      FROM {{cleaning/csv_fields}})
