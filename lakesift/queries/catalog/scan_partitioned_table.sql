WITH
-- include live_lake
tickets AS (
    SELECT regexp_extract(folder, '/year=([^/]*)', 1) AS year, regexp_extract(folder, '/ward=([^/]*)', 1) AS ward,
        max(whole) FILTER (column_no = 1) AS ticketno, max(text) FILTER (column_no = 2) AS issuedat,
        max(text) FILTER (column_no = 3) AS street, max(whole) FILTER (column_no = 4) AS postcode,
        max(number) FILTER (column_no = 5) AS fine, max(text) FILTER (column_no = 6) AS paid
    FROM cells
    WHERE regexp_full_match(folder, 'data/input/parking_tickets/year=[^/]*/ward=[^/]*')
        AND header = 'TicketNo,IssuedAt,Street,PostCode,Fine,Paid'
    GROUP BY folder, key, line_no
)
SELECT 1 AS read_no, * FROM tickets WHERE year = '2024'
UNION ALL
SELECT 2, * FROM tickets WHERE ward IN ('old town', '7')
UNION ALL
SELECT 3, * FROM tickets WHERE year = '2023' AND ward = 'east'
