WITH RECURSIVE
-- include live_lake
-- include lake_schemas
result AS (
    SELECT folder AS location, header, table_name, classification, record_count,
        record_bytes / nullif(record_count, 0) AS avg_record_size, if(header = '', NULL, ',') AS field_delimiter,
        (header <> '')::INT AS header_lines
    FROM named_tables
    WHERE registered
)
SELECT * FROM result
