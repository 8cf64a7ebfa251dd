WITH
-- include live_lake
-- include stored_entries
accepted AS (SELECT * FROM entries QUALIFY count(flaw) OVER (PARTITION BY job_id) = 0),
picked AS (
    SELECT job_name, entry_no, target_type, line_no,
        nullif(CASE
            WHEN header = '' THEN json_extract_string(line, '$.' || replace(source_path, '`', '"'))
            ELSE fields[list_position(names, source_path)]
        END, '') AS text
    FROM accepted LEFT JOIN (SELECT * FROM records WHERE well_formed) USING (folder)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
        CASE target_type
            WHEN 'string' THEN text
            WHEN 'double' THEN (number + 0)::VARCHAR
            WHEN 'long' THEN whole::VARCHAR
            WHEN 'int' THEN try_cast(whole AS INT)::VARCHAR
            WHEN 'short' THEN try_cast(whole AS SMALLINT)::VARCHAR
        END AS written
    FROM picked
)
SELECT job_name, entry_no, count(line_no) AS rows_written, count(written) AS filled,
    count(DISTINCT written) AS distinct_values,
    coalesce(fsum(if(target_type = 'string', length(written), try_cast(written AS DOUBLE))), 0) AS total
FROM typed
GROUP BY job_name, entry_no
