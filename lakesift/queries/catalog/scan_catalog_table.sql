WITH
-- include live_lake
result AS (
    SELECT max(whole) FILTER (column_no = 1) AS gaugeid, max(text) FILTER (column_no = 2) AS readat,
        max(number) FILTER (column_no = 3) AS rain, max(whole) FILTER (column_no = 4) AS tips,
        max(number) FILTER (column_no = 5) AS battery, max(text) FILTER (column_no = 6) AS status
    FROM cells
    WHERE folder = 'data/input/rain_gauges' AND header = 'GaugeID,ReadAt,Rain,Tips,Battery,Status'
    GROUP BY key, line_no
)
SELECT * FROM result
