WITH RECURSIVE
-- include live_lake
-- include lake_schemas
result AS (
    SELECT folder, header, classification, file_count, record_count, column_count, registered, base_name, table_name
    FROM named_tables
)
SELECT * FROM result
