SELECT (row_number() OVER (ORDER BY avg_popularity DESC, track_genre))::INT AS position, *
FROM (SELECT track_genre, round(100 * sum(popularity) / count(*)) / 100 AS avg_popularity,
             count(*) AS total_tracks
      FROM tracks GROUP BY track_genre HAVING count(*) >= 100)
QUALIFY position <= 15
