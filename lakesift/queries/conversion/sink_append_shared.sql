WITH
-- include converted
runs (run_no, dataset, copies) AS (
    VALUES (1, 'weather', 1), (2, 'weather', 1), (3, 'weather', 2),
        (1, 'incidents', 0), (2, 'incidents', 1), (3, 'incidents', 1)
)
SELECT run_no, dataset, copies * count(*) FILTER (column_no = 1) AS rows_in_folder,
    copies * count(*) FILTER (is_kept) AS filled_cells
FROM runs LEFT JOIN mapped_cells USING (dataset)
GROUP BY run_no, dataset, copies
