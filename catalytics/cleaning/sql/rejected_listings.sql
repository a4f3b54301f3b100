SELECT row_no, track_id, outcome AS reason, first_row_no
FROM {{cleaning/typed_export_outcomes}}
WHERE outcome <> 'kept'
