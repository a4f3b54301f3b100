SELECT * EXCLUDE (row_no, first_row_no, outcome, sound)
FROM {{cleaning/typed_export_outcomes}}
WHERE outcome = 'kept'
