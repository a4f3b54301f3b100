WITH classes AS (
    SELECT model_name, class::TEXT AS line,
           coalesce(avg((is_hit = class)::INT) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INT) FILTER (is_hit = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (is_hit = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{models/counted_scores}})
    GROUP BY model_name, class)
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
