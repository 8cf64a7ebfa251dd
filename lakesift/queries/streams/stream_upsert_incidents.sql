WITH
-- include crash_feed
result AS (
    SELECT tamainid, record_id, received_at, first_received_at, versions, town_id,
        crash_date, injuries, numpassengers, vehicle_type, location_description
    FROM current_reports
)
SELECT * FROM result
