-- A point is dropped if the stretches before and after it are parallel.
FROM {{models/roc_curve}}
WINDOW along AS (PARTITION BY model_name, is_chance ORDER BY point)
QUALIFY coalesce(abs((tpr - lag(tpr) OVER along) * (lead(fpr) OVER along - fpr)
                     - (fpr - lag(fpr) OVER along) * (lead(tpr) OVER along - tpr)), 1) > 1e-14
