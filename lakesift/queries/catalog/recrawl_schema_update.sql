WITH RECURSIVE
crawls (crawl_no, moment) AS (VALUES (1, TIMESTAMP '2024-01-01'), (2, NULL)),
-- include lake_tables
-- include lake_schemas
lasting AS (SELECT folder, header FROM registered_tables GROUP BY ALL HAVING count(*) = 2)
SELECT folder, header, field_name AS column_name,
    max(data_type) FILTER (crawl_no = 1) AS old_type, max(data_type) FILTER (crawl_no = 2) AS new_type,
    CASE
        WHEN old_type IS NULL THEN 'added'
        WHEN new_type IS NULL THEN 'removed'
        WHEN old_type = new_type THEN 'unchanged'
        ELSE 'retyped'
    END AS change
FROM all_fields JOIN lasting USING (folder, header)
GROUP BY folder, header, field_name
