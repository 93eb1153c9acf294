WITH filled AS (
    SELECT business_id, line_no IS NOT NULL AS has_profile,
           coalesce(stars, (SELECT mu FROM global_mean_rating)) AS b_stars,
           coalesce(attribute_values, (SELECT list(0::DOUBLE) FROM attribute_vocabulary), [])
               AS attribute_values,
           coalesce(COLUMNS('^(review_count|is_open|checkin_.*|photo_count|tip_.*)$'), 0)::DOUBLE
               AS '\1'
    FROM business_profiles
    JOIN attribute_dense_vectors USING (business_id)
    FULL JOIN checkin_summary USING (business_id)
    FULL JOIN photo_counts USING (business_id)
    FULL JOIN tip_statistics USING (business_id)
)
SELECT business_id, has_profile, review_count AS b_review_count, b_stars, is_open AS b_is_open,
       attribute_values, checkin_total, checkin_avg,
       checkin_total / greatest(review_count, 1) AS checkin_total_per_review,
       checkin_total / greatest(b_stars, 1) AS checkin_total_per_star,
       checkin_avg / greatest(review_count, 1) AS checkin_avg_per_review,
       checkin_avg / greatest(b_stars, 1) AS checkin_avg_per_star,
       photo_count, tip_count, tip_avg_likes, tip_total_likes, tip_avg_length, tip_unique_users
FROM filled
