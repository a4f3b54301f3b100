SELECT file_name, count(*) AS data_records,
       count(*) FILTER (outcome = 'duplicate_id') AS duplicate_id,
       count(*) FILTER (outcome = 'null_critical') AS null_critical,
       count(*) FILTER (outcome = 'zero_duration') AS zero_duration,
       count(*) FILTER (outcome = 'too_long') AS too_long,
       count(*) FILTER (outcome = 'kept') AS kept
FROM {{cleaning/csv_export_outcomes}} JOIN track_csv USING (record_no)
GROUP BY file_name
