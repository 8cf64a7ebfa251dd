-- The distinct weather records with their time, and the current reading per town and time.
timed_readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(w.rowid, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND w.rowid NOT LIKE '0000%' THEN try_cast(w.rowid AS TIMESTAMP) END AS reading_at
    FROM (SELECT DISTINCT * FROM weather_readings) w
),
placed_readings AS (SELECT * FROM timed_readings WHERE town_id IS NOT NULL AND reading_at IS NOT NULL),
current_readings AS (
    SELECT *, min(received_at) OVER (PARTITION BY town_id, reading_at) AS first_received_at
    FROM placed_readings
    QUALIFY row_number() OVER (PARTITION BY town_id, reading_at ORDER BY received_at DESC, record_id DESC) = 1
),
