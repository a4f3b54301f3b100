SELECT raw.track_genre AS raw_genre, standard.track_genre,
       if(regexp_matches(standard.track_genre, 'indian|punjabi|desi|bollywood|bhangra'),
          'Indian/South Asian', 'Global') AS region,
       count(*) AS listings, count(*) OVER (PARTITION BY standard.track_genre) AS spellings
FROM raw_tracks AS raw JOIN {{cleaning/typed_export_outcomes}} AS standard USING (row_no)
WHERE raw.track_genre IS NOT NULL
GROUP BY raw.track_genre, standard.track_genre
