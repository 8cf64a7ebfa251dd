WITH
-- include live_lake
result AS (
    SELECT folder, header, file_count, record_count, count(*) FILTER (NOT well_formed) AS malformed_count, record_bytes,
        avg(strlen(line)) AS avg_record_size, max(strlen(line)) AS max_record_size
    FROM found_tables LEFT JOIN records USING (folder, header)
    GROUP BY ALL
)
SELECT * FROM result
