-- The tables, CSV cells and CSV columns that each of the crawls sees. A null moment stands for the live files.
source_files AS (
    SELECT crawl_no, object_key AS key, lake_files.*
    FROM lake_files JOIN crawls ON CASE
        WHEN moment IS NULL THEN deleted_at IS NULL
        ELSE created_at <= moment AND coalesce(deleted_at > moment, true)
    END
    WHERE starts_with(object_key, 'data/input/') AND NOT ends_with(object_key, '/')
),
source_lines AS (SELECT * FROM lake_lines),
-- include parsed_files
record_totals AS (
    SELECT crawl_no, folder, header, count(*) AS counted, sum(strlen(line)) AS weighed FROM records GROUP BY ALL
),
found_tables AS (
    SELECT crawl_no, folder, header, classification, count(*) AS file_count,
        min(key) AS first_key, max(key) AS last_key,
        coalesce(max(counted), 0) AS record_count, coalesce(max(weighed), 0)::BIGINT AS record_bytes
    FROM files LEFT JOIN record_totals USING (crawl_no, folder, header)
    WHERE header IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM (
        SELECT crawl_no, folder, header, key, created_at, line_no,
            generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS text
        FROM records
        WHERE well_formed AND header <> ''
    )
),
header_fields AS (
    SELECT DISTINCT crawl_no, folder, header, generate_subscripts(names, 1)::INT AS column_no,
        unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM files
    WHERE classification = 'csv'
),
csv_columns AS (
    SELECT crawl_no, folder, header, header_fields.column_no, column_name, count(text) AS filled,
        CASE
            WHEN filled = 0 OR count(number) < filled THEN 'string'
            WHEN count(whole) < filled THEN 'double'
            ELSE 'long'
        END AS data_type
    FROM header_fields LEFT JOIN cells USING (crawl_no, folder, header, column_no)
    GROUP BY crawl_no, folder, header, header_fields.column_no, column_name
),
