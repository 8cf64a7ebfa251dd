WITH RECURSIVE
-- include live_lake
-- include lake_schemas
-- include stored_entries
matched AS (
    SELECT folder, header, field_name AS source_path, count(*) AS hits, min(data_type) AS found_type
    FROM all_fields
    GROUP BY ALL
)
SELECT job_name, entry_no, coalesce(header, '') AS header, source_path, if(hits = 1, found_type, NULL) AS actual_type,
    CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN file_count IS NULL THEN 'no_table'
        WHEN hits IS NULL THEN 'missing_source'
        WHEN hits > 1 THEN 'ambiguous_source'
        WHEN found_type <> source_type THEN 'type_differs'
        ELSE 'ok'
    END AS verdict
FROM entries LEFT JOIN found_tables USING (folder) LEFT JOIN matched USING (folder, header, source_path)
