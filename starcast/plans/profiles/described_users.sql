-- The profile that each user's last stored record gives, and that of the last delivered one.
SELECT delivered, user_id, line_no, average_stars, review_count, fans, funny, cool, useful,
       coalesce(try(json_array_length(elite)), 0)::BIGINT AS elite_years,
       CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN greatest(DATE '2024-01-01' - try_cast(member_since AS DATE), 0)
            ELSE 0 END::BIGINT AS tenure_days,
       compliment_funny, compliment_cool, compliment_photos,
       compliment_writer, compliment_hot, compliment_note,
       coalesce(try(json_array_length(friends)), 0)::BIGINT AS friend_count
FROM (SELECT false AS delivered, * FROM current_users
      UNION ALL BY NAME
      SELECT true AS delivered, * FROM delivered_users)
