WITH checked AS (
    SELECT *, [c[1] FOR c IN [
               ('popularity', 6, popularity IS NULL), ('duration_ms', 7, duration_ms IS NULL),
               ('explicit', 8, explicit IS NULL), ('danceability', 9, danceability IS NULL),
               ('energy', 10, energy IS NULL), ('key', 11, key IS NULL),
               ('loudness', 12, loudness IS NULL), ('mode', 13, mode IS NULL),
               ('speechiness', 14, speechiness IS NULL), ('acousticness', 15, acousticness IS NULL),
               ('instrumentalness', 16, instrumentalness IS NULL), ('liveness', 17, liveness IS NULL),
               ('valence', 18, valence IS NULL), ('tempo', 19, tempo IS NULL),
               ('time_signature', 20, time_signature IS NULL)]
               IF c[3] AND f[c[2]] IS NOT NULL] AS bad
    FROM {{cleaning/csv_values}}
    WHERE track_id IS DISTINCT FROM 'track_id')
SELECT record_no, file_name,
       CASE WHEN row_no IS NULL THEN 'bad_index' WHEN field_count > 21 THEN 'too_many_fields'
            WHEN field_count < 21 THEN 'too_few_fields' WHEN len(bad) > 0 THEN 'bad_value' END AS reason,
       field_count::INT AS field_count, if(reason = 'bad_value', bad, []) AS bad_columns, record
FROM checked
WHERE reason IS NOT NULL
