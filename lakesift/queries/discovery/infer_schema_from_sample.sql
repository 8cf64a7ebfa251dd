WITH
-- include live_lake
opening_records AS (
    SELECT key, line_no FROM records QUALIFY row_number() OVER (PARTITION BY key ORDER BY line_no) <= 10
),
opening_cells AS (SELECT * FROM cells JOIN opening_records USING (key, line_no))
SELECT folder, header, header_fields.column_no, column_name, count(text) AS sampled_values,
    CASE
        WHEN count(text) = 0 OR count(number) < count(text) THEN 'string'
        WHEN count(whole) < count(text) THEN 'double'
        ELSE 'long'
    END AS sampled_type
FROM header_fields LEFT JOIN opening_cells USING (folder, header, column_no)
GROUP BY folder, header, header_fields.column_no, column_name
