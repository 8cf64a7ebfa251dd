WITH
-- include crash_feed
verdicts AS (
    SELECT record_id, unnest([
        if(lat IS DISTINCT FROM geo_location.lat OR lon IS DISTINCT FROM geo_location.lon, 'point', NULL),
        if([vehicle1, vehicle2, vehicle3, vehicle4, vehicle5]
            IS DISTINCT FROM list_resize(coalesce(vehicle_type, []), 5), 'vehicles', NULL),
        if(NOT regexp_full_match(year, ' *[+]?0*' || year(crash_day) || ' *')
            OR NOT regexp_full_match(month, ' *[+]?0*' || month(crash_day) || ' *'), 'calendar', NULL),
        if(CASE lower(trim(fatalities, ' ')) WHEN 'yes' THEN fatality = 0 WHEN 'no' THEN fatality > 0 END,
            'fatalities', NULL),
        if(CASE lower(trim(injuries, ' ')) WHEN 'yes' THEN possblinj = 0 WHEN 'no' THEN possblinj > 0 END,
            'injuries', NULL)
    ]) AS check_name, tamainid
    FROM timed_records
)
SELECT * FROM verdicts WHERE check_name IS NOT NULL
