WITH
-- include converted
-- include crash_feed
delivered AS (
    SELECT wholes[39] AS tamainid, arrived_at, file_name,
        texts[35] AS crash_date,
        texts[8] AS injuries,
        try_cast(wholes[6] AS INT) AS numpassengers,
        CASE WHEN json_type(line, '$.vehicle_type') = 'ARRAY'
            THEN json_extract_string(line, '$.vehicle_type[*]') END AS vehicle_type,
        texts[44] AS location_description
    FROM source_values
    WHERE dataset = 'incidents' AND tamainid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tamainid ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
),
applied AS (
    SELECT delivered.*, if(received_at IS NULL, 'inserted', 'updated') AS action
    FROM delivered LEFT JOIN current_reports USING (tamainid)
    WHERE received_at IS NULL OR arrived_at >= received_at
)
SELECT tamainid, action, arrived_at AS version_at, file_name AS source_file,
    crash_date, injuries, numpassengers, vehicle_type, location_description
FROM applied
UNION ALL
SELECT tamainid, 'kept', received_at, NULL, crash_date, injuries, numpassengers, vehicle_type, location_description
FROM current_reports ANTI JOIN applied USING (tamainid)
