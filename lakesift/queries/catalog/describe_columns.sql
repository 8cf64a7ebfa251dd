WITH RECURSIVE
-- include live_lake
-- include lake_schemas
result AS (
    SELECT folder, header, schema_order[1] AS column_no, path[1] AS column_name, data_type
    FROM top_columns JOIN registered_tables USING (folder, header)
)
SELECT * FROM result
