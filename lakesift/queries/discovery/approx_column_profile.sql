WITH
-- include live_lake
result AS (
    SELECT folder, header, header_fields.column_no, column_name, count(text) AS filled, count(number) AS number_count
    FROM header_fields LEFT JOIN cells USING (folder, header, column_no)
    GROUP BY ALL
)
SELECT * FROM result
