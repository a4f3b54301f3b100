SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS FIRST, track_genre))::INT
           AS position,
       track_genre, region, value
FROM {{analytics/south_asian_vs_global}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_popularity, avg_danceability))
QUALIFY position <= 20
