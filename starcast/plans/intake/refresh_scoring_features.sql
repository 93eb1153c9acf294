WITH vectors AS (
    SELECT business_id, list(coalesce(encoded, 0) ORDER BY idx) AS vector
    FROM merged_businesses AS merged
    JOIN attribute_vocabulary AS word ON true
    LEFT JOIN parsed_attributes AS entry
        ON entry.attributes = merged.attributes AND entry.attribute = word.attribute
    GROUP BY business_id
), of_users AS (
    SELECT user_id, outcome != 'kept' AS user_changed,
           COLUMNS(* EXCLUDE (user_id, outcome)) AS 'u_\0'
    FROM upsert_user_profiles
), filled AS (
    SELECT test_pairs.line_no, user_id, business_id,
           coalesce(user_changed OR delivered OR touched, false) AS refreshed,
           coalesce(u_average_stars, (SELECT mu FROM global_mean_rating)) AS u_average_stars,
           coalesce(business.stars, (SELECT mu FROM global_mean_rating)) AS b_stars,
           coalesce(vector, (SELECT list(0::DOUBLE) FROM attribute_vocabulary), [])
               AS attribute_values,
           coalesce(COLUMNS('^(u_[^a].*|review_count|is_open|checkin_.*|photo_count|tip_.*)$'),
                    0)::DOUBLE AS '\1'
    FROM test_pairs
    LEFT JOIN of_users USING (user_id)
    LEFT JOIN merged_businesses AS business USING (business_id)
    LEFT JOIN vectors USING (business_id)
    LEFT JOIN merge_business_activity USING (business_id)
)
SELECT line_no, user_id, business_id, refreshed, COLUMNS('^u_'),
       ln(1 + u_tenure_days) AS u_log_tenure,
       u_review_count / greatest(u_tenure_days, 1) AS u_reviews_per_day,
       u_fans / greatest(u_review_count, 1) AS u_fans_per_review,
       u_useful / greatest(u_review_count, 1) AS u_useful_per_review,
       review_count AS b_review_count, b_stars, is_open AS b_is_open,
       attribute_values, checkin_total, checkin_avg,
       checkin_total / greatest(review_count, 1) AS checkin_total_per_review,
       checkin_total / greatest(b_stars, 1) AS checkin_total_per_star,
       checkin_avg / greatest(review_count, 1) AS checkin_avg_per_review,
       checkin_avg / greatest(b_stars, 1) AS checkin_avg_per_star,
       photo_count, tip_count, tip_avg_likes, tip_total_likes, tip_avg_length, tip_unique_users
FROM filled
