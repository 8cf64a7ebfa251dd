-- The distinct crash records with their day and local time, and the current version of each report.
timed_records AS (
    SELECT *,
        CASE WHEN regexp_full_match(ta_date, '\d{4}-\d\d-\d\d') AND ta_date NOT LIKE '0000%'
            THEN try_cast(ta_date AS DATE) END AS crash_day,
        CASE WHEN regexp_full_match(ta_time, '(0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AP]M')
            THEN crash_day + try_strptime(ta_time, ['%I:%M %p', '%I:%M:%S %p'])::TIME END AS crash_local
    FROM (SELECT DISTINCT * FROM crash_incidents)
),
current_reports AS (
    SELECT *, min(received_at) OVER (PARTITION BY tamainid) AS first_received_at,
        count(*) OVER (PARTITION BY tamainid) AS versions
    FROM timed_records
    WHERE tamainid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tamainid ORDER BY received_at DESC, record_id DESC) = 1
),
