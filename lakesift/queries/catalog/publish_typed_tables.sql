WITH RECURSIVE
-- include live_lake
-- include lake_schemas
-- include leaf_values
measured AS (
    SELECT *, if(data_type IN ('int', 'long', 'double'), try_cast(text AS DOUBLE), NULL) AS number,
        CASE data_type
            WHEN 'string' THEN length(text)
            WHEN 'array' THEN json_array_length(text)::DOUBLE
            WHEN 'boolean' THEN (text = 'true')::INT
            ELSE number
        END AS amount
    FROM leaves LEFT JOIN leaf_values USING (crawl_no, folder, header, field_name)
)
SELECT folder, header, field_name AS source_path, data_type, count(key) AS row_count, count(text) AS filled,
    coalesce(sum(amount), 0) AS total, min(number) AS min_number, max(number) AS max_number
FROM measured
GROUP BY ALL
