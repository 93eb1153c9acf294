WITH versions AS (
    SELECT 'site_users' AS table_name, user_id AS entity_id, line_no,
           json_array(average_stars, review_count, fans, funny, cool, useful, elite, member_since,
                      compliment_funny, compliment_cool, compliment_photos, compliment_writer,
                      compliment_hot, compliment_note, friends) AS content
    FROM complete_users
    UNION ALL
    SELECT 'businesses', business_id, line_no, json_array(review_count, stars, is_open, attributes)
    FROM complete_businesses
    UNION ALL
    SELECT 'checkins', business_id, line_no, to_json(list_sort(map_entries(time_slots)))
    FROM complete_checkins
)
SELECT table_name, entity_id, count(*) AS versions, min(line_no) AS first_line_no,
       max(line_no) AS kept_line_no, count(DISTINCT content) > 1 AS conflicting
FROM versions GROUP BY table_name, entity_id HAVING count(*) > 1
