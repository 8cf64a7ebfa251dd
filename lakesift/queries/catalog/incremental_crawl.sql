WITH RECURSIVE
crawls (crawl_no, moment) AS (VALUES (1, TIMESTAMP '2024-01-01'), (2, NULL)),
-- include lake_tables
-- include lake_schemas
sightings AS (SELECT folder, header, key, sum(crawl_no) AS seen_by FROM files WHERE header IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT folder, header, count(*) FILTER (seen_by = 2) AS files_added, count(*) FILTER (seen_by = 1) AS files_removed,
        count(*) FILTER (seen_by = 3) AS files_kept
    FROM sightings
    GROUP BY ALL
),
live_columns AS (
    SELECT folder, header, list(path[1] || ':' || data_type ORDER BY schema_order) AS listed
    FROM top_columns
    WHERE crawl_no = 2
    GROUP BY ALL
)
SELECT changes.*, coalesce(record_count, 0) AS record_count, coalesce(record_bytes, 0) AS record_bytes,
    coalesce(listed, []) AS column_types
FROM changes
LEFT JOIN (SELECT * FROM found_tables WHERE crawl_no = 2) USING (folder, header)
LEFT JOIN live_columns USING (folder, header)
