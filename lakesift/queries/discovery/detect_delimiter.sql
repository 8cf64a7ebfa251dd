WITH
-- include live_lake
-- include delimiters
result AS (
    SELECT object_key, if(fits, name, NULL) AS delimiter, if(fits, header_width, NULL)::INT AS field_count,
        record_count, if(fits, fitting, NULL) AS well_formed
    FROM detected
)
SELECT * FROM result
