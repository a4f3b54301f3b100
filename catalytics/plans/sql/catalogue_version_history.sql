WITH states AS (
    FROM tracks WHERE track_id IS NOT NULL
    UNION ALL BY NAME
    (SELECT * EXCLUDE (received_at, fault) FROM {{cleaning/valid_readings}}
     QUALIFY row_number() OVER (PARTITION BY track_id, observed_at ORDER BY feed_id DESC) = 1)),
changes AS (
    SELECT * EXCLUDE (fields)
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (feed_id, observed_at))) AS fields FROM states)
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY track_id ORDER BY observed_at NULLS FIRST))
SELECT * EXCLUDE (feed_id, observed_at), row_number() OVER history AS version, feed_id,
       observed_at AS valid_from, lead(observed_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY track_id ORDER BY observed_at NULLS FIRST)
