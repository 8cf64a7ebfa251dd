WITH RECURSIVE
-- include live_lake
-- include lake_schemas
leaves AS (SELECT folder, header, path, schema_order FROM all_fields WHERE data_type <> 'struct'),
written AS (
    SELECT folder, header, count(*) AS width,
        count(nullif(CASE
            WHEN header = '' THEN json_extract_string(line, '$."' || array_to_string(path, '"."') || '"')
            ELSE fields[schema_order[1]]
        END, '')) AS filled
    FROM (SELECT * FROM records WHERE well_formed) JOIN leaves USING (folder, header)
    GROUP BY folder, header, key, line_no
)
SELECT folder, header,
    (SELECT count(*) FROM leaves WHERE leaves.folder = t.folder AND leaves.header = t.header)::INT AS column_count,
    count(width) AS rows_written, coalesce(sum(filled), 0)::BIGINT AS filled_cells,
    count(*) FILTER (filled = width) AS complete_rows
FROM registered_tables t LEFT JOIN written USING (folder, header)
GROUP BY t.folder, t.header
