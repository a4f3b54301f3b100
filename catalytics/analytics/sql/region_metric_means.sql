SELECT region, metric, round_even(avg(round(1000 * value)), 0) / 1000 AS score
FROM {{analytics/region_bubbles}}
UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_popularity, avg_danceability, avg_energy, avg_valence))
GROUP BY region, metric
