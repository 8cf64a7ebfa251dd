WITH
-- include landing
numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 200)::INT AS part_no
    FROM dataset_records
    WHERE dataset = 'weather'
)
SELECT file_name, part_no, file_name || '-part' || part_no AS part_name, count(*)::INT AS record_count,
    sum(strlen(line))::BIGINT AS record_bytes, arg_min(line, line_no) AS first_record,
    arg_max(line, line_no) AS last_record
FROM numbered
GROUP BY file_name, part_no
