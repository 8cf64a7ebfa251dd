WITH
-- include crash_feed
result AS (
    SELECT record_id, tamainid, town_id, crash_day, crash_local,
        CASE WHEN regexp_full_match(crash_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}[+-]\d\d:[0-5]\d')
            AND crash_date[21:] <= '18:00' AND crash_date NOT LIKE '0000%'
            THEN try_cast(crash_date[:19] AS TIMESTAMP) - to_minutes(
                if(crash_date[20] = '-', -1, 1) * (crash_date[21:22]::INT * 60 + crash_date[24:]::INT))
        END AS crash_utc,
        CASE lower(trim(injuries, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_injuries,
        CASE lower(trim(fatalities, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_fatalities,
        CASE lower(trim(workarea, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS in_work_area,
        CASE WHEN regexp_full_match(numpedestrians, ' *[+-]?[0-9]+ *')
            THEN try_cast(numpedestrians AS INT) END AS pedestrians,
        geo_location.lat AS latitude, geo_location.lon AS longitude, vehicle_type
    FROM timed_records
)
SELECT * FROM result
