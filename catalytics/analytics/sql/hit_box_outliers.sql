SELECT track_id, feature, is_hit, value, side
FROM {{analytics/boxed_values}}
WHERE side IS NOT NULL AND track_id IS NOT NULL
