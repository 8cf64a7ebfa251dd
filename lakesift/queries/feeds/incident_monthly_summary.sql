WITH
-- include crash_feed
result AS (
    SELECT town_id, coalesce(strftime(crash_day, '%Y-%m'), 'unknown') AS crash_month,
        coalesce(nullif(upper(trim(weather, ' ')), ''), 'UNKNOWN') AS sky, count(*) AS crashes,
        count(*) FILTER (lower(trim(injuries, ' ')) = 'yes') AS injury_crashes,
        coalesce(sum(possblinj), 0)::BIGINT AS people_hurt, coalesce(sum(fatality), 0)::BIGINT AS people_killed,
        coalesce(sum(len(list_filter(vehicle_type, lambda v: v <> ''))), 0)::BIGINT AS vehicles
    FROM current_reports
    WHERE town_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM result
