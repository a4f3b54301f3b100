-- Each non-empty CSV record with its unquoted fields f, of which the missing ones are null.
SELECT record_no, file_name, record, len(written) AS field_count,
       [CASE WHEN v NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                            'nan', 'null') THEN v END
        FOR v IN [if(w LIKE '"%', replace(w[2:-2], '""', '"'), w) FOR w IN written]] AS f
FROM (SELECT *, regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS written
      FROM track_csv WHERE record <> '')
