SELECT record_id,
    to_json(contributing_factor)::VARCHAR AS contributing_factor,
    to_json(rdconfigur)::VARCHAR AS rdconfigur,
    to_json(vehicle_type)::VARCHAR AS vehicle_type,
    to_json(rdclass)::VARCHAR AS rdclass,
    to_json(rdcharacter)::VARCHAR AS rdcharacter
FROM crash_incidents
