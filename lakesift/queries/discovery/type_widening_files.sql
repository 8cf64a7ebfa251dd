WITH
-- include live_lake
ranked_cells AS (
    SELECT *, CASE WHEN whole IS NOT NULL THEN 1 WHEN number IS NOT NULL THEN 2 ELSE 3 END AS width
    FROM cells
    WHERE text IS NOT NULL
),
file_widths AS (
    SELECT folder, header, column_no, key, max(width) AS new_width,
        max(max(width)) OVER (
            PARTITION BY folder, header, column_no ORDER BY created_at, key
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS old_width
    FROM ranked_cells
    GROUP BY folder, header, column_no, key, created_at
)
SELECT folder, header, header_fields.column_no, ['long', 'double', 'string'][new_width] AS new_type, column_name,
    ['long', 'double', 'string'][old_width] AS old_type, key AS object_key, count(*) AS misfit_count,
    min(text) AS example
FROM header_fields
JOIN file_widths USING (folder, header, column_no)
JOIN ranked_cells USING (folder, header, column_no, key)
WHERE width > old_width
GROUP BY ALL
