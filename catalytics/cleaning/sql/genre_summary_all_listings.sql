SELECT track_genre, count(*) AS listed_tracks, count(*) FILTER (outcome = 'kept') AS first_tracks,
       round_even(1000 * sum(popularity) / count(*), 0) / 1000 AS avg_popularity,
       round_even(1000 * sum(is_hit) / count(*), 0) / 1000 AS hit_rate
FROM (FROM {{cleaning/typed_export_outcomes}}
      WHERE sound AND track_id IS NOT NULL
      QUALIFY row_no = min(row_no) OVER (PARTITION BY track_id, track_genre))
GROUP BY track_genre
