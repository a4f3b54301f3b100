WITH holdout_scores AS (
    SELECT unnest(['danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
                   'instrumentalness', 'liveness', 'valence', 'tempo', 'duration_min', 'explicit',
                   'key', 'mode', 'time_signature']) AS model_name,
           NULL AS track_genre, is_hit, unnest(features) AS probability
    FROM {{models/modelling_rows}})
SELECT model_name AS feature, greatest(area, 1 - area) AS auc,
       CASE sign(area - 0.5) WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' END AS hits_are
FROM (SELECT model_name, auc AS area FROM {{models/model_quality_by_genre}})
