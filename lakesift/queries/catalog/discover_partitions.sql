WITH
-- include live_lake
leveled AS (
    SELECT *, regexp_replace(folder, '(/[^/=]+=[^/]*)+$', '') AS root_folder,
        string_split(folder[length(root_folder) + 2:], '/') AS levels,
        list_transform(levels, lambda l: l[:strpos(l, '=') - 1]) AS partition_keys,
        list_transform(levels, lambda l: l[strpos(l, '=') + 1:]) AS partition_values
    FROM found_tables
)
SELECT folder, header, root_folder, partition_keys, partition_values, file_count, record_count,
    count(*) OVER same_table AS table_partitions, (sum(record_count) OVER same_table)::BIGINT AS table_records
FROM leveled
WHERE root_folder <> folder
WINDOW same_table AS (PARTITION BY root_folder, header, partition_keys)
