-- JSON fields, the fields of all tables, and whether each table can be registered. Follows lake_tables.
json_values (crawl_no, folder, path, place, value) AS (
    SELECT crawl_no, folder, []::VARCHAR[], 0::BIGINT, line FROM records WHERE well_formed AND header = ''
    UNION ALL
    SELECT crawl_no, folder, list_append(path, unnest(json_keys(value))), generate_subscripts(json_keys(value), 1),
        unnest(json_extract(value, '$.*'))::VARCHAR
    FROM json_values
    WHERE json_type(value) = 'OBJECT'
),
json_kinds AS (
    SELECT *,
        CASE
            WHEN value = 'null' THEN NULL
            WHEN value LIKE '"%' THEN 'string'
            WHEN value LIKE '{%' THEN 'struct'
            WHEN value LIKE '[%' THEN 'array'
            WHEN value IN ('true', 'false') THEN 'boolean'
            WHEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL THEN 'int'
            WHEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 'long'
            WHEN value IS NOT NULL THEN 'double'
        END AS kind
    FROM (
        SELECT *, false AS is_element FROM json_values WHERE place > 0
        UNION ALL
        SELECT crawl_no, folder, path, place, unnest(json_extract(value, '$[*]'))::VARCHAR, true
        FROM json_values
        WHERE value LIKE '[%'
    )
),
json_types AS (
    SELECT crawl_no, folder, path, is_element, min(place) AS place, count(kind) AS filled,
        CASE
            WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('int', 'long')) THEN 'long'
            WHEN bool_and(kind IN ('int', 'long', 'double')) THEN 'double'
            ELSE 'string'
        END AS data_type
    FROM json_kinds
    GROUP BY crawl_no, folder, path, is_element
),
json_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY crawl_no, folder, path[:-2] ORDER BY place, path[-1])::INT AS field_no
    FROM json_types
    WHERE NOT is_element
),
json_fields AS (
    SELECT *, [field_no] AS schema_order FROM json_numbered WHERE len(path) = 1
    UNION ALL
    SELECT child.*, list_append(parent.schema_order, child.field_no)
    FROM json_fields parent JOIN json_numbered child
        ON child.crawl_no = parent.crawl_no AND child.folder = parent.folder AND child.path[:-2] = parent.path
    WHERE parent.data_type = 'struct'
),
all_fields AS (
    SELECT crawl_no, folder, '' AS header, path, schema_order, data_type, filled,
        array_to_string(list_transform(path, lambda k: if(contains(k, '.'), '`' || k || '`', k)), '.') AS field_name
    FROM json_fields
    UNION ALL
    SELECT crawl_no, folder, header, [column_name], [column_no], data_type, filled, column_name FROM csv_columns
),
top_columns AS (SELECT * FROM all_fields WHERE len(path) = 1),
checked_tables AS (
    SELECT found_tables.*, count(path)::INT AS column_count,
        count(path) > 0 AND count(DISTINCT nullif(lower(path[1]), '')) = count(path) AS registered
    FROM found_tables LEFT JOIN top_columns USING (crawl_no, folder, header)
    GROUP BY ALL
),
registered_tables AS (SELECT * FROM checked_tables WHERE registered),
named_tables AS (
    SELECT *,
        CASE
            WHEN NOT registered THEN NULL
            WHEN count(*) FILTER (registered) OVER (PARTITION BY crawl_no, base_name) = 1 THEN base_name
            ELSE base_name || '_' || md5(folder || chr(10) || header)[:16]
        END AS table_name
    FROM (
        SELECT *, 'demo_' || regexp_replace(lower(string_split(folder, '/')[-1]), '[^a-z0-9]', '_', 'g') AS base_name
        FROM checked_tables
    )
),
