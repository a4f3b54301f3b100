WITH scores AS (
    FROM {{models/counted_scores}} QUALIFY count(DISTINCT is_hit) OVER (PARTITION BY model_name) = 2)
SELECT model_name, false AS is_chance, dense_rank() OVER downwards AS point, probability AS threshold,
       sum(1 - is_hit) OVER downwards / sum(1 - is_hit) OVER model AS fpr,
       sum(is_hit) OVER downwards / sum(is_hit) OVER model AS tpr
FROM scores
WINDOW model AS (PARTITION BY model_name),
       downwards AS (PARTITION BY model_name ORDER BY probability DESC)
UNION SELECT model_name, false, 0, NULL, 0, 0 FROM scores
UNION VALUES ('Random Classifier', true, 0, NULL, 0, 0), ('Random Classifier', true, 1, NULL, 1, 1)
