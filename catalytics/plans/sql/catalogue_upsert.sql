WITH latest AS {{cleaning/latest_readings}}
SELECT *, 'kept' AS action FROM tracks ANTI JOIN latest USING (track_id) WHERE track_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (feed_id, observed_at, received_at, fault),
       if(track_id IN (SELECT track_id FROM tracks), 'updated', 'inserted')
FROM latest
