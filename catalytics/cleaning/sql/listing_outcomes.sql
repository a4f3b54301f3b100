-- What cleaning makes of every listing of the relation "incoming".
SELECT * EXCLUDE (fault), min(row_no) OVER (PARTITION BY track_id) AS first_row_no,
       if(row_no > first_row_no, 'duplicate_id', coalesce(fault, 'kept')) AS outcome,
       fault IS NULL AS sound
FROM {{cleaning/judged_rows}}
