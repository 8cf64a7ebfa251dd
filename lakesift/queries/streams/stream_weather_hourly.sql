WITH
-- include weather_feed
counted AS (
    SELECT *, received_at > reading_at + INTERVAL 48 HOUR AS is_late
    FROM placed_readings
    QUALIFY is_late
        OR row_number() OVER (PARTITION BY town_id, reading_at, is_late ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT town_id, date_trunc('hour', reading_at) AS hour_start, count(*) FILTER (NOT is_late) AS readings,
    count(*) FILTER (is_late) AS late_records,
    avg(tempout) FILTER (NOT is_late AND tempout BETWEEN -80 AND 140) AS mean_temp,
    sum(rain) FILTER (NOT is_late AND isfinite(rain) AND rain >= 0) AS total_rain,
    max(hispeed) FILTER (NOT is_late) AS max_gust
FROM counted
GROUP BY ALL
