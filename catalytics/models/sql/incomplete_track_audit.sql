SELECT column_name, count(*) AS missing, count(*) FILTER (gaps = 1) AS only_missing,
       avg(is_hit) AS hit_rate
FROM (SELECT *, count(*) OVER (PARTITION BY track) AS gaps
      FROM (SELECT track_id AS track, is_hit,
                   COLUMNS(* EXCLUDE (artists, album_name, track_name, popularity, duration_ms,
                                      track_genre, is_hit)) IS NULL
            FROM tracks)
      UNPIVOT (lacks FOR column_name IN (COLUMNS(* EXCLUDE (track, is_hit))))
      WHERE lacks)
GROUP BY column_name
