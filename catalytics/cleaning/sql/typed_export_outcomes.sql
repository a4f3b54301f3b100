WITH incoming AS (FROM raw_tracks)
FROM {{cleaning/listing_outcomes}}
