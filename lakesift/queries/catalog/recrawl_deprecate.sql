WITH RECURSIVE
crawls (crawl_no, moment) AS (VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-07-01'), (3, NULL)),
-- include lake_tables
-- include lake_schemas
result AS (
    SELECT crawls.crawl_no, folder, header,
        CASE
            WHEN max(seen.crawl_no) < crawls.crawl_no THEN 'deprecated'
            WHEN count(*) = 1 THEN 'created'
            WHEN bool_or(seen.crawl_no = crawls.crawl_no - 1) THEN 'kept'
            ELSE 'restored'
        END AS status,
        arg_max(file_count, seen.crawl_no) AS file_count, arg_max(record_count, seen.crawl_no) AS record_count
    FROM crawls JOIN registered_tables seen ON seen.crawl_no <= crawls.crawl_no
    GROUP BY crawls.crawl_no, folder, header
)
SELECT * FROM result
