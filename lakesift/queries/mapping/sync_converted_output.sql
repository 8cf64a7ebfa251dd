WITH RECURSIVE
crawls (crawl_no, moment) AS (VALUES (1, TIMESTAMP '2024-01-01'), (2, NULL)),
-- include lake_tables
-- include lake_schemas
-- include leaf_values
mappings AS (
    SELECT folder, header,
        list(field_name || ':' || data_type ORDER BY schema_order) FILTER (crawl_no = 1) IS DISTINCT FROM
        list(field_name || ':' || data_type ORDER BY schema_order) FILTER (crawl_no = 2) AS mapping_changed
    FROM leaves
    GROUP BY folder, header
),
file_rows AS (
    SELECT crawl_no, key, count(DISTINCT line_no) AS row_count, count(nullif(text, '')) AS filled
    FROM leaf_values
    GROUP BY ALL
),
feeding_files AS (
    SELECT folder, header, key, sum(crawl_no) AS seen_by, coalesce(max(row_count), 0) AS written,
        coalesce(max(filled) FILTER (crawl_no = 2), 0) AS filled_now
    FROM files JOIN registered_tables USING (crawl_no, folder, header) LEFT JOIN file_rows USING (crawl_no, key)
    GROUP BY ALL
)
SELECT folder, header,
    CASE
        WHEN bool_and(seen_by = 2) THEN 'created'
        WHEN bool_and(seen_by = 1) THEN 'withdrawn'
        WHEN bool_or(mapping_changed) THEN 'rebuilt'
        WHEN bool_or(seen_by < 3) THEN 'patched'
        ELSE 'unchanged'
    END AS action,
    sum(if(seen_by = 2, 0, written))::BIGINT AS rows_before, sum(if(seen_by = 1, written, 0))::BIGINT AS rows_removed,
    sum(if(seen_by = 2, written, 0))::BIGINT AS rows_added, sum(if(seen_by = 1, 0, written))::BIGINT AS rows_after,
    sum(filled_now)::BIGINT AS filled_cells
FROM feeding_files LEFT JOIN mappings USING (folder, header)
GROUP BY folder, header
