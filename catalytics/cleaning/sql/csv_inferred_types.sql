WITH header AS (
    SELECT unnest(range(21))::INT AS field_no,
           unnest(['row_no', 'track_id', 'artists', 'album_name', 'track_name', 'popularity',
                   'duration_ms', 'explicit', 'danceability', 'energy', 'key', 'loudness', 'mode',
                   'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
                   'time_signature', 'track_genre']) AS field_name),
kinds AS (
    SELECT field_no, f[field_no + 1] AS v,
           CASE WHEN v IS NULL THEN 'null' WHEN lower(v) IN ('true', 'false') THEN 'boolean'
                WHEN regexp_full_match(v, '[+-]?\d+') THEN 'integer'
                WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM (SELECT f, unnest(range(21)) AS field_no FROM {{cleaning/csv_values}}
          WHERE row_no IS NOT NULL AND field_count <= 21))
SELECT field_no, field_name,
       count(*) FILTER (kind = 'null') AS "nulls", count(*) FILTER (kind = 'boolean') AS booleans,
       count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'decimal') AS decimals,
       count(*) FILTER (kind = 'text') AS texts,
       CASE count(v) WHEN 0 THEN 'double' WHEN booleans THEN 'boolean' WHEN integers THEN 'bigint'
                     WHEN integers + decimals THEN 'double' ELSE 'string' END AS inferred_type
FROM header LEFT JOIN kinds USING (field_no)
GROUP BY field_no, field_name
