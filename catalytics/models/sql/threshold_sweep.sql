SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, step) = 1 AS is_best
FROM (SELECT model_name, step, step / 20 AS threshold,
             count(*) FILTER (probability > step / 20 AND is_hit = 1) AS tp,
             count(*) FILTER (probability > step / 20 AND is_hit = 0) AS fp,
             count(*) FILTER (probability <= step / 20 AND is_hit = 1) AS fn,
             count(*) FILTER (probability <= step / 20 AND is_hit = 0) AS tn
      FROM (SELECT *, unnest(range(21))::INT AS step FROM {{models/counted_scores}})
      GROUP BY model_name, step)
