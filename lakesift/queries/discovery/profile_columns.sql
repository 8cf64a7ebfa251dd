WITH
-- include live_lake
distinct_lines AS (
    SELECT folder, header, count(DISTINCT line) AS line_total FROM records WHERE well_formed GROUP BY ALL
)
SELECT folder, header, header_fields.column_no, column_name, count(text) AS filled,
    count(line_no) - count(text) AS null_count, count(DISTINCT text) AS distinct_values,
    max(length(text))::INT AS max_length,
    CASE
        WHEN filled = 0 OR count(number) < filled THEN 'string'
        WHEN count(whole) < filled THEN 'double'
        WHEN count(try_cast(whole AS INT)) < filled THEN 'long'
        WHEN count(try_cast(whole AS SMALLINT)) < filled THEN 'int'
        ELSE 'short'
    END AS narrowest_type,
    if(narrowest_type = 'string', NULL, min(number)) AS min_number,
    if(narrowest_type = 'string', NULL, max(number)) AS max_number,
    filled > 0 AND null_count = 0 AND distinct_values = max(line_total) AS is_key
FROM header_fields LEFT JOIN cells USING (folder, header, column_no) LEFT JOIN distinct_lines USING (folder, header)
GROUP BY folder, header, header_fields.column_no, column_name
