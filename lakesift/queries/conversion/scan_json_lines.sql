WITH
-- include converted
result AS (
    SELECT file_name,
        texts[1] AS vehicle4,
        texts[2] AS contrfact1,
        texts[3] AS month,
        texts[4] AS weather,
        texts[5] AS fatalities,
        try_cast(wholes[6] AS INT) AS numpassengers,
        texts[7] AS year,
        texts[8] AS injuries,
        texts[9] AS ta_date,
        texts[10] AS zone,
        texts[11] AS vehicle1,
        texts[12] AS vehicle2,
        texts[13] AS vehicle3,
        numbers[14] AS lon,
        texts[15] AS vehicle5,
        CASE WHEN json_type(line, '$.contributing_factor') = 'ARRAY'
            THEN json_extract_string(line, '$.contributing_factor[*]') END AS contributing_factor,
        CASE WHEN json_type(line, '$.geo_location') = 'OBJECT'
            THEN {'lat': numbers[17], 'lon': numbers[18]} END AS geo_location,
        CASE WHEN json_type(line, '$.rdconfigur') = 'ARRAY'
            THEN json_extract_string(line, '$.rdconfigur[*]') END AS rdconfigur,
        texts[20] AS trafcontrl,
        texts[21] AS ta_time,
        texts[22] AS contrcir4_desc,
        texts[23] AS vehicleconcat2,
        texts[24] AS vehicleconcat3,
        texts[25] AS rdfeature,
        texts[26] AS rdcondition,
        texts[27] AS contrcir2_desc,
        texts[28] AS lightcond,
        texts[29] AS contrcir3_desc,
        try_cast(wholes[30] AS INT) AS records,
        texts[31] AS contrfact2,
        try_cast(wholes[32] AS INT) AS fatality,
        texts[33] AS tract,
        numbers[34] AS lat,
        texts[35] AS crash_date,
        CASE WHEN json_type(line, '$.vehicle_type') = 'ARRAY'
            THEN json_extract_string(line, '$.vehicle_type[*]') END AS vehicle_type,
        try_cast(wholes[37] AS INT) AS possblinj,
        texts[38] AS rdsurface,
        try_cast(wholes[39] AS INT) AS tamainid,
        CASE WHEN json_type(line, '$.rdclass') = 'ARRAY'
            THEN json_extract_string(line, '$.rdclass[*]') END AS rdclass,
        numbers[41] AS lat2,
        texts[42] AS contrcir1_desc,
        CASE WHEN json_type(line, '$.rdcharacter') = 'ARRAY'
            THEN json_extract_string(line, '$.rdcharacter[*]') END AS rdcharacter,
        texts[44] AS location_description,
        texts[45] AS workarea,
        texts[46] AS vehicleconcat1,
        numbers[47] AS lon2,
        texts[48] AS numpedestrians
    FROM source_values
    WHERE dataset = 'incidents'
)
SELECT * FROM result
