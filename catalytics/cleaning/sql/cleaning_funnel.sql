WITH removed AS (
    SELECT step, rule, count(outcome) AS rows_removed, (SELECT count(*) FROM raw_tracks) AS listings
    FROM (VALUES (1, 'duplicate_id'), (2, 'null_critical'), (3, 'zero_duration'), (4, 'too_long'))
         AS rules (step, rule)
    LEFT JOIN {{cleaning/typed_export_outcomes}} ON outcome = rule
    GROUP BY step, rule)
SELECT step, rule,
       (listings + rows_removed - sum(rows_removed) OVER (ORDER BY step))::BIGINT AS rows_before,
       rows_removed, rows_before - rows_removed AS rows_after
FROM removed
