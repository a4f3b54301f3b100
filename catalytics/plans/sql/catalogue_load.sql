SELECT * EXCLUDE (record_no, row_no, first_row_no, outcome, sound)
FROM {{cleaning/csv_export_outcomes}}
WHERE outcome = 'kept'
