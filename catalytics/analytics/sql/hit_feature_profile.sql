SELECT is_hit, if(is_hit = 1, 'Hit (popularity ≥ 70)', 'Non-Hit (popularity < 70)') AS label,
       feature, round(avg(value), 3) AS score
FROM {{analytics/unit_feature_values}}
GROUP BY is_hit, feature
