WITH
-- include crash_feed
lists AS (
    SELECT record_id, tamainid,
        unnest(['contributing_factor', 'rdconfigur', 'vehicle_type', 'rdclass', 'rdcharacter']) AS list_name,
        unnest([contributing_factor, rdconfigur, vehicle_type, rdclass, rdcharacter]) AS items
    FROM timed_records
)
SELECT record_id, list_name, generate_subscripts(items, 1)::INT AS element_no, tamainid, unnest(items) AS element_value,
    len(items)::INT AS list_size
FROM lists
