WITH
-- include crash_feed
-- include weather_feed
result AS (
    SELECT tamainid, c.town_id, weather, crash_local, reading_at, tempout, outhum, windspeed, rain
    FROM current_reports c LEFT JOIN current_readings r
        ON r.town_id = c.town_id AND reading_at BETWEEN crash_local - INTERVAL 60 MINUTE AND crash_local
    QUALIFY row_number() OVER (PARTITION BY tamainid ORDER BY reading_at DESC) = 1
)
SELECT * FROM result
