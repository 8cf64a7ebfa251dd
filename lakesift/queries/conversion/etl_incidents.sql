WITH
-- include converted
result AS (
    SELECT * EXCLUDE (line) FROM incident_rows
)
SELECT * FROM result
