WITH
-- include landing
result AS (
    SELECT 'demo_' || dataset AS table_name, if(header = '', 'json', 'csv') AS classification,
        (SELECT count(*) FROM files f WHERE f.dataset = layouts.dataset) AS routed_files,
        (SELECT count(*) FROM dataset_files f WHERE f.dataset = layouts.dataset) AS table_files,
        (SELECT count(*) FROM dataset_records r WHERE r.dataset = layouts.dataset) AS record_count,
        (SELECT count(*) FROM dataset_records r WHERE r.dataset = layouts.dataset AND well_formed) AS rows_written,
        if(header = '', 48, 30) AS output_columns
    FROM layouts
)
SELECT * FROM result
