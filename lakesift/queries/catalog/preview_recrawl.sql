WITH RECURSIVE
crawls (crawl_no, moment) AS (VALUES (1, TIMESTAMP '2024-01-01'), (2, NULL)),
-- include lake_tables
-- include lake_schemas
cataloged AS (SELECT folder, header, table_name FROM named_tables WHERE crawl_no = 1 AND registered),
members AS (
    SELECT folder, header, table_name, key,
        bool_or(crawl_no = 1 AND table_name IS NOT NULL) AS is_listed, bool_or(crawl_no = 2) AS is_present
    FROM files LEFT JOIN cataloged USING (folder, header)
    WHERE header IS NOT NULL
    GROUP BY folder, header, table_name, key
)
SELECT folder, header, table_name,
    CASE
        WHEN table_name IS NULL THEN 'uncataloged'
        WHEN NOT bool_or(is_present) THEN 'vanished'
        WHEN bool_and(is_listed AND is_present) THEN 'unchanged'
        ELSE 'changed'
    END AS outlook,
    count(*) FILTER (is_listed AND is_present) AS files_kept,
    count(*) FILTER (NOT is_listed) AS files_added,
    count(*) FILTER (NOT is_present) AS files_removed
FROM members
WHERE is_listed OR is_present
GROUP BY folder, header, table_name
