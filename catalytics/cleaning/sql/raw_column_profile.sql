WITH numbers AS (
    SELECT column_name, if(isnan(raw), NULL, raw) AS v
    FROM (SELECT COLUMNS(* EXCLUDE (row_no, track_id, artists, album_name, track_name,
                                    track_genre))::DOUBLE
          FROM raw_tracks)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS total_rows, count(*) - count(v) AS missing,
       count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value,
       NULL::INT AS max_length
FROM numbers
GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(v), count(DISTINCT v), NULL, NULL,
       max(length(v))::INT
FROM raw_tracks
UNPIVOT INCLUDE NULLS (v FOR column_name IN (track_id, artists, album_name, track_name, track_genre))
GROUP BY column_name
