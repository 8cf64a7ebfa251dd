WITH
-- include live_lake
result AS (
    SELECT object_key, folder, string_split(key, '/')[-1] AS file_name, size_bytes FROM files
)
SELECT * FROM result
