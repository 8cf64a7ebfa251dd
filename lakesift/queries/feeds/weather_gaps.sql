WITH
-- include weather_feed
pairs AS (
    SELECT town_id, lag(reading_at) OVER (PARTITION BY town_id ORDER BY reading_at) AS last_before,
        reading_at AS first_after, if(arcint BETWEEN 1 AND 1440, arcint, 15)::INT AS step_minutes
    FROM current_readings
)
SELECT *, ceil(date_diff('second', last_before, first_after) / (60 * step_minutes))::BIGINT - 1 AS missing_readings
FROM pairs
WHERE first_after > last_before + to_minutes(step_minutes)
