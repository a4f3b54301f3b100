SELECT row_number() OVER (ORDER BY row_no) - 1 AS position, row_no, track_id
FROM {{cleaning/typed_export_outcomes}}
WHERE outcome = 'kept'
