SELECT (row_number() OVER (ORDER BY avg_popularity DESC, track_genre))::INT AS position, *,
       position <= 20 AS in_top_20
FROM {{analytics/genre_measures}}
WHERE total_tracks >= 50
