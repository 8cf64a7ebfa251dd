WITH
-- include landing
result AS (
    SELECT file_name, dataset, 'data/input/' || dataset || '/' || file_name AS target_key,
        if(dataset IS NULL, NULL, size_bytes) AS copied_bytes
    FROM files
)
SELECT * FROM result
