WITH tracks AS {{cleaning/latest_readings}}
FROM {{analytics/genre_summary}}
