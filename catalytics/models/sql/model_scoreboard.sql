-- The area comes from the hits' mean rank among all scores (Mann and Whitney).
SELECT model_name, count(*) AS scored_rows, count(*) FILTER (is_hit = 1) AS hits,
       avg((is_hit = predicted)::INT) AS accuracy,
       (avg(mid_rank) FILTER (is_hit = 1) - (hits + 1) / 2) / nullif(scored_rows - hits, 0) AS auc,
       precision, recall, f1
FROM (SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
      FROM {{models/counted_scores}}
      WINDOW upwards AS (PARTITION BY model_name ORDER BY probability))
JOIN {{models/classification_report}} USING (model_name)
WHERE line = 'weighted avg'
GROUP BY model_name, precision, recall, f1
