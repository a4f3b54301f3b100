WITH extremes AS (
    SELECT if(min(popularity) = max(popularity), 0.5, 0) AS margin,
           min(popularity) - margin AS lo, max(popularity) + margin AS hi
    FROM tracks HAVING count(*) > 0),
bins AS (SELECT lo, hi, unnest(range(50))::INT AS bin FROM extremes)
SELECT bin, (lo + bin * (hi - lo) / 50)::DOUBLE AS bin_start,
       (lo + (bin + 1) * (hi - lo) / 50)::DOUBLE AS bin_end,
       (SELECT count(*) FROM tracks
        WHERE 50 * (popularity - lo) >= bin * (hi - lo)
          AND (50 * (popularity - lo) < (bin + 1) * (hi - lo) OR bin = 49)) AS total_tracks
FROM bins
