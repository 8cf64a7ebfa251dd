WITH
-- include converted
outcomes AS (
    SELECT dataset, column_no, file_name,
        CASE
            WHEN text IS NULL THEN 'absent'
            WHEN is_kept THEN 'converted'
            WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN 'lost_overflow'
            WHEN number IS NOT NULL THEN 'lost_fraction'
            ELSE 'lost_other'
        END AS outcome
    FROM mapped_cells
)
SELECT dataset, replace(column_name, '.', '_') AS column_name,
    count(*) FILTER (outcome = 'absent') AS absent,
    count(*) FILTER (outcome = 'converted') AS converted,
    count(*) FILTER (outcome = 'lost_overflow') AS lost_overflow,
    count(*) FILTER (outcome = 'lost_fraction') AS lost_fraction,
    count(*) FILTER (outcome = 'lost_other') AS lost_other,
    count(DISTINCT file_name) FILTER (outcome LIKE 'lost%') AS files_affected
FROM mapped_columns LEFT JOIN outcomes USING (dataset, column_no)
WHERE mapped_type <> 'string'
GROUP BY dataset, mapped_columns.column_name
