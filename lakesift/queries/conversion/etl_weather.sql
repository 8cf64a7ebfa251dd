WITH
-- include converted
result AS (
    SELECT * EXCLUDE (file_name) FROM weather_rows
)
SELECT * FROM result
