WITH
-- include landing
places AS (
    SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_place FROM landing_lines
)
SELECT file_name, line_place, dataset,
    CASE
        WHEN dataset = 'incidents' THEN 'not_json_object'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < 30 THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS reason,
    line AS line_text
FROM dataset_records JOIN places USING (file_id, line_no)
WHERE NOT well_formed
