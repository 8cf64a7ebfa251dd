WITH
-- include live_lake
result AS (
    SELECT folder, header, column_no, column_name, data_type FROM csv_columns
)
SELECT * FROM result
