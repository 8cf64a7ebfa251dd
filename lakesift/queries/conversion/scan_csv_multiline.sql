WITH
-- include live_lake
counted AS (
    SELECT object_key, header, line_no, line_text, length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM files JOIN lake_lines USING (file_id)
    WHERE folder = 'data/input/road_complaints' AND header = 'TicketID,OpenedAt,Street,Details,Status'
),
marked AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY object_key ORDER BY line_no) - quotes) % 2 = 0 AS starts FROM counted
),
joined AS (
    SELECT object_key, header, string_agg(line_text, chr(10) ORDER BY line_no) AS text, count(*)::INT AS line_count
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY object_key ORDER BY line_no) AS record_no FROM marked)
    GROUP BY object_key, header, record_no
    HAVING sum(quotes) % 2 = 0
),
split AS (
    SELECT *, CASE
        WHEN NOT contains(text, '"') THEN string_split(text, ',')
        WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS fields
    FROM joined
    WHERE text <> header
)
SELECT object_key,
    CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') THEN try_cast(fields[1] AS BIGINT) END AS ticketid,
    nullif(fields[2], '') AS openedat, nullif(fields[3], '') AS street, nullif(fields[4], '') AS details,
    nullif(fields[5], '') AS status, line_count
FROM split
WHERE len(fields) = 5
