-- Every boxed value with its box's quartiles, and the side on which it is an outlier, if it is one.
WITH cells AS (
    SELECT track_id, is_hit, feature, value
    FROM (SELECT * REPLACE (popularity::DOUBLE AS popularity) FROM tracks)
    UNPIVOT (value FOR feature IN (popularity, danceability, energy, valence, loudness))),
boxes AS (
    SELECT is_hit, feature,
           [v[floor(x)::INT] + (x - floor(x)) * (v[ceil(x)::INT] - v[floor(x)::INT])
            FOR x IN [least(greatest(len(v) * p + 0.5, 1), len(v)) FOR p IN [0.25, 0.5, 0.75]]] AS q
    FROM (SELECT is_hit, feature, list(value ORDER BY value) AS v FROM cells GROUP BY ALL))
SELECT *, CASE WHEN value < q[1] - 1.5 * (q[3] - q[1]) THEN 'low'
               WHEN value > q[3] + 1.5 * (q[3] - q[1]) THEN 'high' END AS side
FROM cells JOIN boxes USING (is_hit, feature)
