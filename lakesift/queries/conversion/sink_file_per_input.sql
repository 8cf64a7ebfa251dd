WITH
-- include converted
times AS (
    SELECT file_name, line_no, nullif(texts[column_no], '') AS moment
    FROM source_values JOIN mapped_columns USING (dataset)
    WHERE column_name IN ('rowid', 'crash_date')
)
SELECT file_name, dataset, 1 AS output_files, count(line_no) AS rows_written, min(moment) AS min_time,
    max(moment) AS max_time
FROM dataset_files LEFT JOIN times USING (file_name)
GROUP BY file_name, dataset
