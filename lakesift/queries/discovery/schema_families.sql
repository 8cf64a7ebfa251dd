WITH RECURSIVE
-- include live_lake
-- include lake_schemas
name_sets AS (
    SELECT folder, header, row_number() OVER (ORDER BY folder, header) AS id,
        list_distinct(list(lower(path[1]))) AS names
    FROM found_tables LEFT JOIN top_columns USING (folder, header)
    GROUP BY folder, header
),
close_pairs AS (
    SELECT a.id, b.id AS other
    FROM name_sets a JOIN name_sets b ON a.id <> b.id AND len(a.names) > 0
        AND 10 * len(list_intersect(a.names, b.names)) >= 7 * len(list_distinct(a.names || b.names))
),
reach (id, other) AS (
    SELECT id, id FROM name_sets
    UNION
    SELECT reach.id, close_pairs.other FROM reach JOIN close_pairs ON reach.other = close_pairs.id
),
families AS (SELECT id, min(other) AS head_id, count(*) AS family_size FROM reach GROUP BY id)
SELECT own.folder, own.header, len(own.names)::INT AS name_count,
    (SELECT count(*) FROM close_pairs WHERE close_pairs.id = own.id) AS close_tables,
    head.folder AS family_folder, head.header AS family_header, family_size
FROM name_sets own JOIN families USING (id) JOIN name_sets head ON head.id = head_id
