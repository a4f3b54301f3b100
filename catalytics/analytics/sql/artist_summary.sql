SELECT artists, total_tracks, avg_popularity
FROM {{analytics/artist_directory_pages}}
WHERE position <= 500
