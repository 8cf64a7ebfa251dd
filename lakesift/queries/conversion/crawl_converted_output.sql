WITH
-- include converted
written AS (SELECT dataset, column_no, text, whole, number FROM mapped_cells WHERE is_kept)
SELECT dataset, column_no, column_name, mapped_type,
    CASE
        WHEN count(text) = 0 OR count(number) < count(text) THEN 'string'
        WHEN mapped_type = 'double' OR count(whole) < count(text) THEN 'double'
        ELSE 'long'
    END AS inferred_type,
    count(text) AS filled
FROM mapped_columns LEFT JOIN written USING (dataset, column_no)
GROUP BY dataset, column_no, column_name, mapped_type
