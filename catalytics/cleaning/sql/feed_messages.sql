-- Every message of the feed once, in the catalogue's form and with its fault.
WITH incoming AS (SELECT DISTINCT ON (feed_id) * FROM track_feed)
FROM {{cleaning/judged_rows}}
