-- Every line split by every candidate separator, and each file's best candidate. Follows lake_tables.
candidates AS (
    SELECT file_id, object_key, first_line, unnest([1, 2, 3, 4]) AS preference,
        unnest(['comma', 'semicolon', 'tab', 'pipe']) AS name, unnest([',', ';', chr(9), '|']) AS mark
    FROM files
    WHERE trim(first_line, ' ')[1] NOT IN ('{', '[', '<')
),
swapped AS (
    SELECT *, translate(line, mark || ',', ',' || mark) AS text FROM candidates JOIN filled_lines USING (file_id)
),
widths AS (
    SELECT *, CASE
        WHEN NOT contains(text, '"') THEN string_split(text, ',')
        WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS parts, len(parts) AS width
    FROM swapped
),
scored AS (
    SELECT object_key, name, preference, header_width, count(*) FILTER (line <> first_line) AS record_count,
        count(*) FILTER (line <> first_line AND width = header_width) AS fitting,
        coalesce(header_width > 1 AND 2 * fitting >= record_count, false) AS fits
    FROM (
        SELECT *, max(width) FILTER (line = first_line) OVER (PARTITION BY object_key, name) AS header_width FROM widths
    )
    GROUP BY object_key, name, preference, header_width
),
detected AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fits DESC, header_width DESC, preference) = 1
),
