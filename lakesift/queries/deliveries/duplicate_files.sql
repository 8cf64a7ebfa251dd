WITH
-- include landing
contents AS (
    SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS line_count
    FROM filled_lines
    GROUP BY file_id
)
SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_name,
    file_name = original_name AS is_original, count(*) OVER (PARTITION BY content) AS group_size, line_count
FROM landing_files JOIN contents USING (file_id)
QUALIFY group_size > 1
