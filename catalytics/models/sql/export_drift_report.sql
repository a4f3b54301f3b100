WITH names AS (
    SELECT ['popularity', 'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo', 'duration_min', 'explicit', 'key',
            'mode', 'time_signature'] AS names),
cells AS (
    SELECT is_old, unnest((FROM names)) AS column_name,
           unnest([popularity, danceability, energy, loudness, speechiness, acousticness,
                   instrumentalness, liveness, valence, tempo, duration_min, explicit, key, mode,
                   time_signature]::DOUBLE[]) AS value
    FROM (SELECT *, true AS is_old FROM tracks UNION ALL SELECT *, false FROM {{cleaning/clean_tracks}})),
sides AS (
    SELECT column_name,
           count(value) FILTER (is_old) AS old_values, count(value) FILTER (NOT is_old) AS new_values,
           count(*) FILTER (is_old AND value IS NULL) AS old_missing,
           count(*) FILTER (NOT is_old AND value IS NULL) AS new_missing,
           avg(value) FILTER (is_old) AS old_mean, avg(value) FILTER (NOT is_old) AS new_mean
    FROM (SELECT unnest(names) AS column_name FROM names) LEFT JOIN cells USING (column_name)
    GROUP BY column_name),
gaps AS (
    SELECT column_name, value, old_values * new_values AS whole,
           abs(sum(is_old::INT) OVER up_to * new_values - sum(1 - is_old::INT) OVER up_to * old_values) AS gap
    FROM cells JOIN sides USING (column_name)
    WHERE value IS NOT NULL AND old_values > 0 AND new_values > 0
    WINDOW up_to AS (PARTITION BY column_name ORDER BY value))
FROM sides LEFT JOIN (
    SELECT column_name, gap / whole AS distance, value AS at_value FROM gaps
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY gap DESC, value) = 1) USING (column_name)
