WITH
-- include landing
compared AS (
    SELECT file_name, names, string_split(lower(layouts.header), ',') AS standard,
        CASE
            WHEN first_line IS NULL THEN 'empty'
            WHEN classification <> 'csv' THEN 'not_csv'
            WHEN NOT list_has_any(names, standard) THEN 'no_header'
            WHEN names = standard THEN 'spelling'
            WHEN list_sort(names) = list_sort(standard) THEN 'reordered'
            ELSE 'columns_differ'
        END AS verdict
    FROM files JOIN layouts USING (dataset)
    WHERE dataset = 'weather' AND first_line IS DISTINCT FROM layouts.header
)
SELECT file_name, verdict,
    if(verdict = 'columns_differ', list_filter(standard, lambda n: NOT list_contains(names, n)), []) AS missing_columns,
    if(verdict = 'columns_differ', list_filter(names, lambda n: NOT list_contains(standard, n)), []) AS extra_columns
FROM compared
