SELECT model_name, track_genre, count(*) AS scored_rows, count(*) FILTER (is_hit = 1) AS hits,
       avg((is_hit = predicted)::INT) AS accuracy, avg(predicted) FILTER (is_hit = 1) AS hit_recall,
       (avg(mid_rank) FILTER (is_hit = 1) - (hits + 1) / 2) / nullif(scored_rows - hits, 0) AS auc
FROM (SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
      FROM {{models/counted_scores}}
      WINDOW upwards AS (PARTITION BY model_name, track_genre ORDER BY probability))
GROUP BY model_name, track_genre
