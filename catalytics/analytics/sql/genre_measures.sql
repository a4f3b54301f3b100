-- Means are scaled before they are divided, so that a tie is exact when it is rounded.
SELECT track_genre,
       round_even(1000 * sum(popularity) / count(*), 0) / 1000 AS avg_popularity,
       round_even(1000 * sum(danceability) / count(danceability), 0) / 1000 AS avg_danceability,
       round_even(1000 * sum(energy) / count(energy), 0) / 1000 AS avg_energy,
       round_even(1000 * sum(valence) / count(valence), 0) / 1000 AS avg_valence,
       round_even(1000 * sum(acousticness) / count(acousticness), 0) / 1000 AS avg_acousticness,
       count(track_id) AS total_tracks,
       round_even(1000 * sum(is_hit) / count(*), 0) / 1000 AS hit_rate
FROM tracks
GROUP BY track_genre
