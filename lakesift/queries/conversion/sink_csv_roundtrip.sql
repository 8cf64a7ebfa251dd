SELECT record_id, received_at, tamainid, zone, weather, vehicleconcat3, location_description, numpassengers, lat, lon
FROM crash_incidents
