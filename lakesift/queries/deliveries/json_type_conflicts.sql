WITH RECURSIVE
-- include landing
walked (file_name, arrived_at, path, value) AS (
    SELECT file_name, arrived_at, []::VARCHAR[], line FROM dataset_records WHERE dataset = 'incidents' AND well_formed
    UNION ALL
    SELECT file_name, arrived_at, list_append(path, unnest(json_keys(value))),
        unnest(json_extract(value, '$.*'))::VARCHAR
    FROM walked
    WHERE json_type(value) = 'OBJECT'
),
kinds AS (
    SELECT file_name, arrived_at,
        array_to_string(list_transform(path, lambda k: if(contains(k, '.'), '`' || k || '`', k)), '.') AS field_path,
        CASE
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(value))
            ELSE 'number'
        END AS kind
    FROM walked
    WHERE len(path) > 0 AND value <> 'null'
)
SELECT field_path, kind, count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY field_path) AS share,
    count(DISTINCT file_name) AS file_count, first(file_name ORDER BY arrived_at, file_name) AS first_file
FROM kinds
GROUP BY field_path, kind
QUALIFY count(*) OVER (PARTITION BY field_path) > 1
