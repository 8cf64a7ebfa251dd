-- The live files of the bucket's input tree, as the only crawl.
crawls (crawl_no, moment) AS (VALUES (1, NULL::TIMESTAMP)),
-- include lake_tables
