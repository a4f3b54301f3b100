SELECT *, (SELECT count(*) FROM tracks) AS source_rows
FROM (VALUES
    ('header', 'catalogue_kpis', 1),
    ('genres', 'genre_explorer', (SELECT count(*) FROM {{analytics/genre_explorer}})),
    ('audio', 'feature_correlation_matrix', 100),
    ('audio', 'hit_radar_profile', 16),
    ('artists', 'artist_leaderboard', (SELECT count(*) FROM {{analytics/artist_leaderboard}})),
    ('india', 'region_bubbles', (SELECT count(*) FROM {{analytics/region_bubbles}})),
    ('india', 'region_metric_means', (SELECT count(*) FROM {{analytics/region_metric_means}})),
    ('hits', 'hit_share', (SELECT count(*) FROM {{analytics/hit_share}})),
    ('hits', 'hit_box_summary', (SELECT count(*) FROM {{analytics/hit_box_summary}})),
    ('hits', 'hit_box_outliers', (SELECT count(*) FROM {{analytics/hit_box_outliers}}))
) AS published (tab, view_name, row_count)
