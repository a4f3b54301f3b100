SELECT series, point, feature,
       (SELECT avg(value) FROM {{analytics/unit_feature_values}} AS v
        WHERE v.is_hit = outline.is_hit AND v.feature = outline.feature) AS score
FROM (SELECT *, unnest(range(8))::INT AS point,
             unnest(['danceability', 'energy', 'valence', 'acousticness', 'speechiness',
                     'instrumentalness', 'liveness', 'danceability']) AS feature
      FROM (VALUES (1, 'Hit Songs'), (0, 'Non-Hit Songs')) AS classes (is_hit, series)) AS outline
