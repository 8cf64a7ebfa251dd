WITH
-- include live_lake
result AS (
    SELECT folder, header, classification, file_count, first_key, last_key FROM found_tables
)
SELECT * FROM result
