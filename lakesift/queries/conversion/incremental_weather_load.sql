WITH
-- include converted
scheduled AS (
    SELECT file_name,
        CASE
            WHEN arrived_at < '2023-07-01' THEN 1
            WHEN arrived_at < '2024-01-01' THEN 2
            WHEN arrived_at < '2024-07-01' THEN 3
            ELSE 4
        END AS run_no
    FROM dataset_files
    WHERE dataset = 'weather'
)
SELECT run_no, count(DISTINCT scheduled.file_name) AS new_files, count(weather_rows.file_name) AS new_rows,
    min(rowid) AS min_rowid, max(rowid) AS max_rowid,
    (sum(count(weather_rows.file_name)) OVER (ORDER BY run_no))::BIGINT AS total_rows
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS run_no)
LEFT JOIN scheduled USING (run_no)
LEFT JOIN weather_rows USING (file_name)
GROUP BY run_no
