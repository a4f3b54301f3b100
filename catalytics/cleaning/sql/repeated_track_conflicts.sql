SELECT raw.track_id, count(*) AS listings, min(row_no) AS first_row_no,
       list_sort(list_distinct(list(judged.track_genre))) AS genres,
       min(raw.popularity) AS min_popularity, max(raw.popularity) AS max_popularity,
       bool_or(sound) AND NOT bool_or(outcome = 'kept') AS lost_to_first
FROM raw_tracks AS raw JOIN {{cleaning/typed_export_outcomes}} AS judged USING (row_no)
WHERE raw.track_id IS NOT NULL
GROUP BY raw.track_id
HAVING count(*) > 1
