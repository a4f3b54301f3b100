SELECT bucket_no, low || '-' || high AS bucket,
       (SELECT count(*) FROM tracks WHERE popularity BETWEEN low AND high) AS total_tracks
FROM (VALUES (1, 0, 20), (2, 21, 40), (3, 41, 60), (4, 61, 70), (5, 71, 80), (6, 81, 100))
     AS buckets (bucket_no, low, high)
