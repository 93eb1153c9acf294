WITH all_checkins AS (
    SELECT business_id, coalesce(list_sum(visits), 0) AS total, len(visits) AS slots
    FROM (SELECT false AS delivered, line_no, business_id, map_values(time_slots) AS visits
          FROM current_checkins
          UNION ALL
          SELECT true, line_no, record_id, (record ->> '$.time_slots.*')::BIGINT[]
          FROM delivered_records WHERE file_name = 'checkin.json')
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivered DESC, line_no DESC) = 1
), all_photos AS (
    SELECT business_id, count(*) AS photo_rows
    FROM (SELECT business_id FROM photos
          UNION ALL
          SELECT record_id FROM delivered_records WHERE file_name = 'photo.json')
    GROUP BY business_id
), all_tips AS (
    SELECT business_id, count(*) AS tip_rows, sum(likes) AS likes, avg(length(text)) AS length,
           count(DISTINCT [user_id]) AS users
    FROM (SELECT business_id, user_id, likes, text FROM complete_tips
          UNION ALL
          SELECT record_id,
                 if(json_type(record, 'user_id') = 'VARCHAR', record ->> 'user_id', NULL),
                 (record ->> 'likes')::BIGINT, record ->> 'text'
          FROM delivered_records WHERE file_name = 'tip.json')
    GROUP BY business_id
)
SELECT business_id,
       coalesce(total, 0)::BIGINT AS checkin_total,
       checkin_total / greatest(slots, 1) AS checkin_avg,
       coalesce(photo_rows, 0) AS photo_count,
       coalesce(tip_rows, 0) AS tip_count,
       coalesce(likes / tip_rows, 0) AS tip_avg_likes,
       coalesce(likes, 0)::BIGINT AS tip_total_likes,
       coalesce(length, 0) AS tip_avg_length,
       coalesce(users, 0) AS tip_unique_users,
       business_id IN (SELECT record_id FROM delivered_records
                       WHERE file_name IN ('checkin.json', 'photo.json', 'tip.json')) AS touched
FROM all_checkins FULL JOIN all_photos USING (business_id) FULL JOIN all_tips USING (business_id)
