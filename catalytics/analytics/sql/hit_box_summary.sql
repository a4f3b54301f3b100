SELECT is_hit, feature, upper(feature[1]) || feature[2:] AS title, count(*) AS n,
       q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(value) FILTER (side IS NULL) AS whisker_low,
       max(value) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers
FROM {{analytics/boxed_values}}
GROUP BY is_hit, feature, q
