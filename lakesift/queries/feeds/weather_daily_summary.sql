WITH
-- include weather_feed
daily AS (
    SELECT *, reading_at::DATE AS reading_day, if(tempout BETWEEN -80 AND 140, tempout, NULL) AS temperature,
        upper(trim(winddir, ' ')) AS direction
    FROM current_readings
),
winds AS (
    SELECT town_id, reading_day, direction AS main_direction
    FROM daily
    WHERE direction IN (
        'N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'
    )
    GROUP BY town_id, reading_day, direction
    QUALIFY row_number() OVER (PARTITION BY town_id, reading_day ORDER BY count(*) DESC, direction) = 1
)
SELECT town_id, reading_day, count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
    avg(temperature) AS mean_temp, sum(rain) FILTER (isfinite(rain) AND rain >= 0) AS total_rain,
    max(hispeed) AS max_gust, main_direction
FROM daily LEFT JOIN winds USING (town_id, reading_day)
GROUP BY town_id, reading_day, main_direction
