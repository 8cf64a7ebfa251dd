WITH RECURSIVE
-- include live_lake
-- include lake_schemas
element_types AS (SELECT folder, path, data_type AS element_type FROM json_types WHERE is_element)
SELECT folder, field_name AS field_path, schema_order[-1] AS field_no, data_type,
    if(data_type = 'array', coalesce(element_type, 'string'), NULL) AS element_type
FROM all_fields LEFT JOIN element_types USING (folder, path)
WHERE header = ''
