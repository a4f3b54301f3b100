SELECT question, item, measure, value
FROM (SELECT 'q1' AS question, track_genre AS item, avg_popularity, total_tracks::DOUBLE AS total_tracks
      FROM {{analytics/top_genres_by_popularity}}
      UNION ALL
      SELECT 'q4', artists, avg_popularity, total_tracks FROM {{analytics/top_artists_by_tracks}})
UNPIVOT (value FOR measure IN (avg_popularity, total_tracks))
UNION ALL
SELECT 'q2', coalesce(label, 'Unknown'), measure, value
FROM {{analytics/explicit_vs_clean}}
UNPIVOT INCLUDE NULLS (value FOR measure IN (avg_popularity, total_tracks, avg_danceability, avg_energy))
UNION ALL
SELECT 'q3', is_hit::TEXT, 'avg_' || feature, score FROM {{analytics/hit_feature_profile}}
UNION ALL
SELECT 'q5', track_genre, measure, value
FROM {{analytics/south_asian_vs_global}}
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    avg_popularity, total_tracks, avg_danceability, avg_energy, avg_valence))
UNION ALL
SELECT 'q6', bucket, 'total_tracks', total_tracks FROM {{analytics/popularity_buckets}}
