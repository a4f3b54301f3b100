SELECT *, 'stored' AS origin FROM tracks WHERE track_id IS NOT NULL
UNION ALL
SELECT *, 'added' FROM {{cleaning/clean_tracks}} ANTI JOIN tracks USING (track_id)
WHERE track_id IS NOT NULL
