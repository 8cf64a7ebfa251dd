WITH
-- include converted
result AS (
    SELECT * EXCLUDE (line) FROM (SELECT DISTINCT * FROM incident_rows)
)
SELECT * FROM result
