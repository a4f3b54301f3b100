SELECT is_hit, if(is_hit = 1, 'Hit (≥70)', 'Not a Hit') AS label, count(*) AS total_tracks,
       count(*) / (SELECT count(*) FROM tracks) AS share,
       (row_number() OVER (ORDER BY count(*) DESC, is_hit))::INT AS position
FROM tracks
GROUP BY is_hit
