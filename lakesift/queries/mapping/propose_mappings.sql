WITH RECURSIVE
-- include live_lake
-- include lake_schemas
result AS (
    SELECT folder, header, row_number() OVER (PARTITION BY folder, header ORDER BY schema_order)::INT AS entry_no,
        field_name AS source_path, data_type AS source_type,
        regexp_replace(array_to_string(path, '.'), '(?s)^(.*\..*)$', '`\1`') AS target_name,
        if(data_type = 'array', 'string', data_type) AS target_type
    FROM all_fields JOIN registered_tables USING (folder, header)
    WHERE data_type <> 'struct'
)
SELECT * FROM result
