SELECT artists, total_tracks, avg_popularity, position::INT AS position, page::INT AS page,
       (row_number() OVER (ORDER BY avg_popularity DESC, artists))::INT AS popularity_position,
       ceil(popularity_position / 15)::INT AS popularity_page
FROM {{analytics/artist_directory_pages}}
WHERE position <= 25
