WITH credited AS (
    SELECT popularity, is_hit,
           list_distinct([nullif(regexp_replace(part, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')
                          FOR part IN string_split(artists, ';')]) AS names
    FROM tracks),
solo AS (
    SELECT names[1] AS name, count(*) AS size, avg(popularity) AS mean
    FROM credited WHERE len(names) = 1 GROUP BY ALL),
pairs AS (
    SELECT artist_a, artist_b, count(*) AS shared_tracks, sum(is_hit)::BIGINT AS hits,
           avg(popularity) AS avg_popularity
    FROM (SELECT *, unnest(names) AS artist_b FROM (SELECT *, unnest(names) AS artist_a FROM credited))
    WHERE artist_a < artist_b
    GROUP BY ALL)
SELECT pairs.*, coalesce(a.size, 0) AS solo_tracks_a, a.mean AS solo_popularity_a,
       coalesce(b.size, 0) AS solo_tracks_b, b.mean AS solo_popularity_b
FROM pairs LEFT JOIN solo a ON a.name = artist_a LEFT JOIN solo b ON b.name = artist_b
