SELECT model_name, bin, count(*) FILTER (inside) AS total_rows,
       count(*) FILTER (inside AND is_hit = 1) AS hits,
       avg(probability) FILTER (inside) AS mean_probability, avg(is_hit) FILTER (inside) AS hit_rate
FROM (SELECT *, least(floor(10 * probability), 9) = bin AS inside
      FROM (SELECT *, unnest(range(10))::INT AS bin FROM {{models/counted_scores}}))
GROUP BY model_name, bin
