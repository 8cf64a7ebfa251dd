WITH RECURSIVE
-- include landing
held AS (SELECT file_name, line FROM dataset_records WHERE dataset = 'weather' AND well_formed),
holdings AS (SELECT DISTINCT * FROM held),
common AS (
    SELECT a.file_name, b.file_name AS other, line FROM holdings a JOIN holdings b USING (line)
    WHERE a.file_name <> b.file_name
),
links AS (SELECT DISTINCT file_name, other FROM common),
reach (file_name, other) AS (
    SELECT file_name, file_name FROM dataset_files WHERE dataset = 'weather'
    UNION
    SELECT reach.file_name, links.other FROM reach JOIN links ON reach.other = links.file_name
),
members AS (SELECT file_name, min(other) AS group_name FROM reach GROUP BY file_name),
totals AS (
    SELECT group_name, count(DISTINCT file_name) AS group_files, count(line) AS group_records,
        count(DISTINCT line) AS group_distinct
    FROM members LEFT JOIN held USING (file_name)
    GROUP BY group_name
)
SELECT file_name,
    (SELECT count(DISTINCT line) FROM common WHERE common.file_name = members.file_name) AS shared_records,
    group_name, group_files, group_records, group_distinct
FROM members JOIN totals USING (group_name)
