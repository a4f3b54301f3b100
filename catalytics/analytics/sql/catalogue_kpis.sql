SELECT *, format('{:,}', total_songs) AS total_songs_text, format('{:,}', genres) AS genres_text,
       format('{:,}', artists) AS artists_text,
       format('{:.1f}/100', round_even(round(10 * avg_popularity, 9), 0) / 10) AS avg_popularity_text,
       format('{:,}', hit_songs) AS hit_songs_text,
       format('{:.1f}%', round_even(round(10 * hit_rate_pct, 9), 0) / 10) AS hit_rate_text
FROM (SELECT count(*) AS total_songs, count(DISTINCT track_genre) AS genres,
             count(DISTINCT artists) AS artists, avg(popularity) AS avg_popularity,
             count(*) FILTER (is_hit = 1) AS hit_songs, 100 * avg(is_hit) AS hit_rate_pct
      FROM tracks)
