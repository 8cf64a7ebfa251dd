WITH
-- include live_lake
result AS (
    SELECT object_key, classification, if(classification = 'csv', len(names), NULL)::INT AS field_count FROM files
)
SELECT * FROM result
