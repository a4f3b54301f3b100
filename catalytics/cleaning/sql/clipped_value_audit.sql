WITH kept AS (
    SELECT popularity::DOUBLE AS popularity, danceability, energy, speechiness, acousticness,
           instrumentalness, liveness, valence
    FROM raw_tracks
    WHERE row_no IN (SELECT row_no FROM {{cleaning/typed_export_outcomes}} WHERE outcome = 'kept')),
cells AS (
    SELECT column_name, nullif(raw, 'NaN') AS v, if(column_name = 'popularity', 100, 1) AS high
    FROM kept UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) - count(v) AS missing, count(*) FILTER (v < 0) AS below,
       count(*) FILTER (v > high) AS above, count(*) FILTER (v BETWEEN 0 AND high) AS in_range,
       min(v) AS raw_min, max(v) AS raw_max
FROM cells
GROUP BY column_name
