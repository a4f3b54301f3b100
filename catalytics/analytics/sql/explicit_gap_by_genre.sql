SELECT track_genre, count(*) AS total_tracks,
       count(*) FILTER (explicit = 1) AS explicit_tracks,
       count(*) FILTER (explicit = 0) AS clean_tracks,
       avg(popularity) FILTER (explicit = 1) AS explicit_popularity,
       avg(popularity) FILTER (explicit = 0) AS clean_popularity,
       avg(is_hit) FILTER (explicit = 1) AS explicit_hit_rate,
       avg(is_hit) FILTER (explicit = 0) AS clean_hit_rate,
       explicit_popularity - clean_popularity AS popularity_gap
FROM tracks
GROUP BY track_genre
HAVING count(*) >= 50
