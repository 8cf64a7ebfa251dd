WITH
-- include live_lake
-- include delimiters
split_lines AS (
    SELECT object_key, line_no, regexp_replace(object_key, '/[^/]*$', '') AS folder, first_line AS header,
        name AS delimiter, line = first_line AS is_header, generate_subscripts(parts, 1) AS place,
        translate(unnest(parts), mark || ',', ',' || mark) AS field
    FROM widths JOIN detected USING (object_key, name)
    WHERE fits AND name <> 'comma' AND width = header_width
),
read_fields AS (
    SELECT *, nullif(field, '') AS text,
        CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN try_cast(field AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
    FROM split_lines
    WHERE NOT is_header
),
typed AS (
    SELECT folder, header, delimiter, place, column_name,
        CASE
            WHEN count(text) = 0 OR count(number) < count(text) THEN 'string'
            WHEN count(whole) < count(text) THEN 'double'
            ELSE 'long'
        END AS data_type
    FROM (SELECT DISTINCT folder, header, delimiter, place, lower(field) AS column_name FROM split_lines WHERE is_header)
    LEFT JOIN read_fields USING (folder, header, delimiter, place)
    GROUP BY ALL
)
SELECT folder, header, delimiter, list(column_name || ':' || data_type ORDER BY place) AS column_types,
    coalesce(list(whole ORDER BY place) FILTER (data_type = 'long'), []) AS long_values,
    coalesce(list(number ORDER BY place) FILTER (data_type = 'double'), []) AS double_values,
    coalesce(list(text ORDER BY place) FILTER (data_type = 'string'), []) AS string_values
FROM read_fields JOIN typed USING (folder, header, delimiter, place)
GROUP BY folder, header, delimiter, object_key, line_no
HAVING count(DISTINCT nullif(column_name, '')) = count(*)
