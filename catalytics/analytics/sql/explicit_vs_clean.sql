SELECT *, 1.2 * max(avg_popularity) OVER () AS axis_popularity,
       1.2 * max(avg_danceability) OVER () AS axis_danceability,
       1.2 * max(avg_energy) OVER () AS axis_energy
FROM (SELECT explicit, ['Clean', 'Explicit'][explicit + 1] AS label, count(*) AS total_tracks,
             round(100 * sum(popularity) / count(*)) / 100 AS avg_popularity,
             round(avg(danceability), 3) AS avg_danceability, round(avg(energy), 3) AS avg_energy
      FROM tracks GROUP BY explicit)
