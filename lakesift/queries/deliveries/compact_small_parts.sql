WITH
-- include live_lake
weights AS (SELECT folder, header, key, count(*) AS held, sum(strlen(line)) AS weight FROM records GROUP BY ALL),
bundled AS (
    SELECT *, ((sum(weight) OVER (PARTITION BY folder, header ORDER BY key) - weight) // 32768)::BIGINT AS bundle_no
    FROM weights
)
SELECT folder, header, bundle_no, count(*) AS source_files, min(key) AS first_key, max(key) AS last_key,
    sum(held)::BIGINT AS record_count, sum(weight)::BIGINT AS record_bytes
FROM bundled
GROUP BY ALL
