-- The well-formed records of both datasets under their fixed mappings, as cells and as rows.
-- include landing
mapped_columns AS (
    SELECT dataset, generate_subscripts(specs, 1)::INT AS column_no,
        split_part(unnest(specs), ' ', 1) AS column_name, split_part(unnest(specs), ' ', 2) AS mapped_type
    FROM (VALUES
        ('weather', [
            'rowid string', 'datetime string', 'tempout double', 'hitemp double', 'lowtemp double', 'outhum long',
            'dewpt double', 'windspeed long', 'winddir string', 'windrun double', 'hispeed long', 'hidir string',
            'windchill double', 'heatindex double', 'thwindex double', 'bar double', 'rain long', 'rainrate long',
            'heatdd double', 'cooldd long', 'intemp double', 'inhum long', 'indew double', 'inheat double',
            'inemc double', 'inairdensity double', 'windsamp long', 'windtx long', 'issrecpt long', 'arcint short']),
        ('incidents', [
            'vehicle4 string', 'contrfact1 string', 'month string', 'weather string', 'fatalities string',
            'numpassengers int', 'year string', 'injuries string', 'ta_date string', 'zone string',
            'vehicle1 string', 'vehicle2 string', 'vehicle3 string', 'lon double', 'vehicle5 string',
            'contributing_factor string', 'geo_location.lat double', 'geo_location.lon double', 'rdconfigur string',
            'trafcontrl string', 'ta_time string', 'contrcir4_desc string', 'vehicleconcat2 string',
            'vehicleconcat3 string', 'rdfeature string', 'rdcondition string', 'contrcir2_desc string',
            'lightcond string', 'contrcir3_desc string', 'records int', 'contrfact2 string', 'fatality int',
            'tract string', 'lat double', 'crash_date string', 'vehicle_type string', 'possblinj int',
            'rdsurface string', 'tamainid int', 'rdclass string', 'lat2 double', 'contrcir1_desc string',
            'rdcharacter string', 'location_description string', 'workarea string', 'vehicleconcat1 string',
            'lon2 double', 'numpedestrians string'])
    ) AS mappings (dataset, specs)
),
source_texts AS (
    SELECT dataset, file_name, arrived_at, line_no, line,
        CASE WHEN dataset = 'weather' THEN fields ELSE json_extract_string(line, [
            '$.vehicle4', '$.contrfact1', '$.month', '$.weather', '$.fatalities', '$.numpassengers', '$.year',
            '$.injuries', '$.ta_date', '$.zone', '$.vehicle1', '$.vehicle2', '$.vehicle3', '$.lon', '$.vehicle5',
            '$.contributing_factor', '$.geo_location.lat', '$.geo_location.lon', '$.rdconfigur', '$.trafcontrl',
            '$.ta_time', '$.contrcir4_desc', '$.vehicleconcat2', '$.vehicleconcat3', '$.rdfeature', '$.rdcondition',
            '$.contrcir2_desc', '$.lightcond', '$.contrcir3_desc', '$.records', '$.contrfact2', '$.fatality',
            '$.tract', '$.lat', '$.crash_date', '$.vehicle_type', '$.possblinj', '$.rdsurface', '$.tamainid',
            '$.rdclass', '$.lat2', '$.contrcir1_desc', '$.rdcharacter', '$.location_description', '$.workarea',
            '$.vehicleconcat1', '$.lon2', '$.numpedestrians'])
        END AS texts
    FROM dataset_records
    WHERE well_formed
),
source_values AS (
    SELECT *,
        list_transform(texts, lambda t:
            CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN try_cast(t AS BIGINT) END) AS wholes,
        list_transform(texts, lambda t:
            CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS numbers
    FROM source_texts
),
mapped_cells AS (
    SELECT *,
        coalesce(CASE mapped_type
            WHEN 'string' THEN text IS NOT NULL
            WHEN 'double' THEN number IS NOT NULL
            WHEN 'long' THEN whole IS NOT NULL
            WHEN 'int' THEN whole BETWEEN -2147483648 AND 2147483647
            WHEN 'short' THEN whole BETWEEN -32768 AND 32767
        END, false) AS is_kept
    FROM (
        SELECT dataset, file_name, generate_subscripts(texts, 1)::INT AS column_no, nullif(unnest(texts), '') AS text,
            unnest(wholes) AS whole, unnest(numbers) AS number
        FROM source_values
    ) JOIN mapped_columns USING (dataset, column_no)
),
weather_rows AS (
    SELECT file_name,
        nullif(texts[1], '') AS rowid,
        nullif(texts[2], '') AS datetime,
        numbers[3] AS tempout,
        numbers[4] AS hitemp,
        numbers[5] AS lowtemp,
        wholes[6] AS outhum,
        numbers[7] AS dewpt,
        wholes[8] AS windspeed,
        nullif(texts[9], '') AS winddir,
        numbers[10] AS windrun,
        wholes[11] AS hispeed,
        nullif(texts[12], '') AS hidir,
        numbers[13] AS windchill,
        numbers[14] AS heatindex,
        numbers[15] AS thwindex,
        numbers[16] AS bar,
        wholes[17] AS rain,
        wholes[18] AS rainrate,
        numbers[19] AS heatdd,
        wholes[20] AS cooldd,
        numbers[21] AS intemp,
        wholes[22] AS inhum,
        numbers[23] AS indew,
        numbers[24] AS inheat,
        numbers[25] AS inemc,
        numbers[26] AS inairdensity,
        wholes[27] AS windsamp,
        wholes[28] AS windtx,
        wholes[29] AS issrecpt,
        try_cast(wholes[30] AS SMALLINT) AS arcint
    FROM source_values
    WHERE dataset = 'weather'
),
incident_rows AS (
    SELECT line,
        nullif(texts[1], '') AS vehicle4,
        nullif(texts[2], '') AS contrfact1,
        nullif(texts[3], '') AS month,
        nullif(texts[4], '') AS weather,
        nullif(texts[5], '') AS fatalities,
        try_cast(wholes[6] AS INT) AS numpassengers,
        nullif(texts[7], '') AS year,
        nullif(texts[8], '') AS injuries,
        nullif(texts[9], '') AS ta_date,
        nullif(texts[10], '') AS zone,
        nullif(texts[11], '') AS vehicle1,
        nullif(texts[12], '') AS vehicle2,
        nullif(texts[13], '') AS vehicle3,
        numbers[14] AS lon,
        nullif(texts[15], '') AS vehicle5,
        nullif(texts[16], '') AS contributing_factor,
        numbers[17] AS geo_location_lat,
        numbers[18] AS geo_location_lon,
        nullif(texts[19], '') AS rdconfigur,
        nullif(texts[20], '') AS trafcontrl,
        nullif(texts[21], '') AS ta_time,
        nullif(texts[22], '') AS contrcir4_desc,
        nullif(texts[23], '') AS vehicleconcat2,
        nullif(texts[24], '') AS vehicleconcat3,
        nullif(texts[25], '') AS rdfeature,
        nullif(texts[26], '') AS rdcondition,
        nullif(texts[27], '') AS contrcir2_desc,
        nullif(texts[28], '') AS lightcond,
        nullif(texts[29], '') AS contrcir3_desc,
        try_cast(wholes[30] AS INT) AS records,
        nullif(texts[31], '') AS contrfact2,
        try_cast(wholes[32] AS INT) AS fatality,
        nullif(texts[33], '') AS tract,
        numbers[34] AS lat,
        nullif(texts[35], '') AS crash_date,
        nullif(texts[36], '') AS vehicle_type,
        try_cast(wholes[37] AS INT) AS possblinj,
        nullif(texts[38], '') AS rdsurface,
        try_cast(wholes[39] AS INT) AS tamainid,
        nullif(texts[40], '') AS rdclass,
        numbers[41] AS lat2,
        nullif(texts[42], '') AS contrcir1_desc,
        nullif(texts[43], '') AS rdcharacter,
        nullif(texts[44], '') AS location_description,
        nullif(texts[45], '') AS workarea,
        nullif(texts[46], '') AS vehicleconcat1,
        numbers[47] AS lon2,
        nullif(texts[48], '') AS numpedestrians
    FROM source_values
    WHERE dataset = 'incidents'
),
