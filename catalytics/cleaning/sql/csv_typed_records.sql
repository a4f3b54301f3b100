SELECT * EXCLUDE (file_name, record, field_count, f)
FROM {{cleaning/csv_values}}
WHERE row_no IS NOT NULL AND field_count <= 21
