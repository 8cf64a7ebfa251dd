WITH
-- include weather_feed
verdicts AS (
    SELECT record_id, unnest([
        if(reading_at IS NULL, 'bad_time', NULL),
        if(datetime <> strftime(reading_at, '%m/%d/%Y %I:%M:%S %p'), 'time_mismatch', NULL),
        if(nullif(tempout, 'NaN') < nullif(lowtemp, 'NaN') OR nullif(tempout, 'NaN') > nullif(hitemp, 'NaN'),
            'temperature_order', NULL),
        if(least(outhum, inhum) < 0 OR greatest(outhum, inhum) > 100, 'humidity_range', NULL),
        if(rain < 0, 'negative_rain', NULL),
        if(windspeed > hispeed, 'wind_order', NULL),
        if(winddir NOT IN (
            '---', 'N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'
        ), 'bad_direction', NULL),
        if(arcint < 1 OR arcint > 1440, 'bad_interval', NULL)
    ]) AS rule_name, town_id
    FROM timed_readings
)
SELECT * FROM verdicts WHERE rule_name IS NOT NULL
