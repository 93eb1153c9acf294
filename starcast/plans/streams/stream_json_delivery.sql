SELECT file_name, status, count(*) AS line_count, count(DISTINCT record_id) AS distinct_ids,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM ingest_json_delivery GROUP BY file_name, status
