WITH cells AS {{analytics/unit_feature_values}},
features AS (
    SELECT feature, avg(is_hit) FILTER (value IS NOT NULL) AS overall FROM cells GROUP BY feature)
SELECT feature, bin, count(is_hit) AS total_tracks, count(*) FILTER (is_hit = 1) AS hits,
       avg(is_hit) AS hit_rate, hit_rate / nullif(overall, 0) AS lift
FROM (SELECT *, unnest(range(10))::INT AS bin FROM features)
LEFT JOIN (SELECT *, least(floor(10 * value), 9)::INT AS bin FROM cells WHERE value IS NOT NULL)
     USING (feature, bin)
GROUP BY feature, bin, overall
