WITH
-- include converted
result AS (
    SELECT * FROM weather_rows
)
SELECT * FROM result
