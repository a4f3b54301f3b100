SELECT *, (probability > 0.5)::INT AS predicted
FROM holdout_scores
WHERE is_hit IS NOT NULL AND probability IS NOT NULL
