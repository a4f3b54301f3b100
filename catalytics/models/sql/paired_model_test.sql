WITH scored AS (
    SELECT track_id, is_hit, model_name, max(probability) AS p FROM holdout_scores
    WHERE track_id IS NOT NULL AND is_hit IS NOT NULL AND probability IS NOT NULL
    GROUP BY ALL),
cases AS (
    SELECT track_id, is_hit, a.model_name AS model_a, b.model_name AS model_b, a.p AS pa, b.p AS pb
    FROM scored a JOIN scored b USING (track_id, is_hit)
    WHERE a.model_name < b.model_name),
placed AS (
    SELECT own.model_a, own.model_b, own.track_id, own.is_hit,
           avg((1 + sign(own.pa - rival.pa) * (own.is_hit - rival.is_hit)) / 2) AS a,
           avg((1 + sign(own.pb - rival.pb) * (own.is_hit - rival.is_hit)) / 2) AS b
    FROM cases own LEFT JOIN cases rival
      ON own.model_a = rival.model_a AND own.model_b = rival.model_b AND own.is_hit = 1 - rival.is_hit
    GROUP BY ALL)
SELECT model_a, model_b, count(*) FILTER (is_hit = 1) AS hits, count(*) FILTER (is_hit = 0) AS non_hits,
       avg(a) FILTER (is_hit = 1) AS auc_a, avg(b) FILTER (is_hit = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (is_hit = 1) / hits + var_samp(a - b) FILTER (is_hit = 0) / non_hits)
           AS gap_se,
       CASE WHEN auc_a - auc_b > 1.96 * gap_se THEN model_a
            WHEN auc_b - auc_a > 1.96 * gap_se THEN model_b END AS winner
FROM placed
GROUP BY model_a, model_b
