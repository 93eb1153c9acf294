SELECT line_no, record_id AS user_id,
       unnest(from_json(record, '{
           "average_stars": "DOUBLE", "review_count": "BIGINT", "fans": "BIGINT",
           "funny": "BIGINT", "cool": "BIGINT", "useful": "BIGINT", "member_since": "VARCHAR",
           "compliment_funny": "BIGINT", "compliment_cool": "BIGINT", "compliment_photos": "BIGINT",
           "compliment_writer": "BIGINT", "compliment_hot": "BIGINT", "compliment_note": "BIGINT"
       }')),
       (record -> 'elite')::VARCHAR AS elite,
       (record -> 'friends')::VARCHAR AS friends
FROM (SELECT * FROM delivered_records WHERE file_name = 'user.json'
      QUALIFY line_no = max(line_no) OVER (PARTITION BY record_id))
