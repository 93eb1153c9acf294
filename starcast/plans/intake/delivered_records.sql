SELECT line_no, file_name, record_id, json_group_object(field, value) AS record
FROM ingest_json_delivery JOIN delivered_fields USING (line_no)
WHERE status = 'ok'
GROUP BY line_no, file_name, record_id
