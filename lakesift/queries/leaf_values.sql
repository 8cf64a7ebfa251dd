-- The leaves of every registered table, and their text in each well-formed record. Follows lake_schemas.
leaves AS (
    SELECT all_fields.* EXCLUDE (filled)
    FROM all_fields JOIN registered_tables USING (crawl_no, folder, header)
    WHERE data_type <> 'struct'
),
leaf_values AS (
    SELECT crawl_no, folder, header, field_name, key, line_no,
        CASE
            WHEN header = '' THEN json_extract_string(line, '$."' || array_to_string(path, '"."') || '"')
            ELSE nullif(fields[schema_order[1]], '')
        END AS text
    FROM (SELECT * FROM records WHERE well_formed) JOIN leaves USING (crawl_no, folder, header)
),
