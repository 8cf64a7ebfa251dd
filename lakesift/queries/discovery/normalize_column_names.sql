WITH
-- include live_lake
result AS (
    SELECT * EXCLUDE (crawl_no), count(*) OVER (PARTITION BY folder, header, column_name) > 1 AS collides
    FROM header_fields
)
SELECT * FROM result
