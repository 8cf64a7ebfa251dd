-- Classifies source_files by their source_lines and splits their records.
filled_lines AS (
    SELECT file_id, line_no, line_text AS line,
        CASE
            WHEN NOT contains(line_text, '"') THEN string_split(line_text, ',')
            WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM source_lines
    WHERE trim(line_text, ' ' || chr(9)) <> '' AND file_id IN (SELECT file_id FROM source_files)
),
first_lines AS (
    SELECT file_id, line AS first_line, fields AS raw_names
    FROM filled_lines
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
),
sizes AS (
    SELECT file_id, count(*) AS line_count, sum(strlen(line_text)) AS text_bytes FROM source_lines GROUP BY file_id
),
files AS (
    SELECT *,
        regexp_replace(key, '/?[^/]*$', '') AS folder,
        coalesce(text_bytes + (line_count - 1 + final_newline::INT) * (1 + crlf::INT), 0)::BIGINT AS size_bytes,
        list_transform(raw_names, lambda n: lower(n)) AS names,
        CASE
            WHEN first_line IS NULL THEN 'empty'
            WHEN trim(first_line, ' ')[1] = '{' THEN 'json'
            WHEN trim(first_line, ' ')[1] NOT IN ('[', '<') AND len(raw_names) > 1 THEN 'csv'
            ELSE 'unknown'
        END AS classification,
        CASE classification WHEN 'csv' THEN first_line WHEN 'json' THEN '' END AS header
    FROM source_files LEFT JOIN first_lines USING (file_id) LEFT JOIN sizes USING (file_id)
),
records AS (
    SELECT files.* EXCLUDE (first_line, raw_names), line_no, line, fields,
        CASE
            WHEN header = '' THEN json_valid(line) AND trim(line, ' ' || chr(9))[1] = '{'
            ELSE coalesce(len(fields) = len(names), false)
        END AS well_formed
    FROM files JOIN filled_lines USING (file_id)
    WHERE line <> header
),
