SELECT record_id, tamainid::VARCHAR AS report_id, numpassengers::BIGINT AS passengers,
    CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]+ *') THEN try_cast(year AS SMALLINT) END AS crash_year,
    CASE WHEN regexp_full_match(zone, ' *[+-]?[0-9]+ *') THEN try_cast(zone AS INT) END AS zone_no,
    geo_location.lat AS latitude, geo_location.lon AS longitude, to_json(vehicle_type)::VARCHAR AS vehicles,
    {'lat': lat2, 'lon': lon2} AS rough, NULL::INT AS speed_limit
FROM crash_incidents
