SELECT record_id AS business_id, line_no,
       (record ->> 'review_count')::BIGINT AS review_count,
       (record ->> 'stars')::DOUBLE AS stars,
       (record ->> 'is_open')::BIGINT AS is_open,
       (record -> 'attributes')::VARCHAR AS attributes
FROM delivered_records WHERE file_name = 'business.json'
QUALIFY line_no = max(line_no) OVER (PARTITION BY record_id)
