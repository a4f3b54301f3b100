SELECT model_name, cell.actual, cell.predicted,
       count(*) FILTER (s.is_hit = cell.actual AND s.predicted = cell.predicted) AS total_rows
FROM (SELECT *, unnest([{actual: c // 2, predicted: c % 2} FOR c IN [0, 1, 2, 3]]) AS cell
      FROM {{models/counted_scores}}) AS s
GROUP BY model_name, cell
