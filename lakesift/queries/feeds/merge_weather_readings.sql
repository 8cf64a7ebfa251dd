WITH
-- include weather_feed
result AS (
    SELECT town_id, reading_at, strftime(reading_at, '%Y-%m') AS reading_month, record_id, received_at,
        first_received_at, tempout, outhum, windspeed, winddir, bar, rain, arcint
    FROM current_readings
)
SELECT * FROM result
