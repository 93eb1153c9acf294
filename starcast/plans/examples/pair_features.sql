WITH of_users AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, line_no)) AS 'u_\0'
    FROM (SELECT * FROM user_profiles JOIN user_engagement USING (user_id))
)
SELECT pair_table, line_no, user_id, business_id, label,
       coalesce(u_average_stars, (SELECT mu FROM global_mean_rating)) AS u_average_stars,
       coalesce(COLUMNS('^u_[^a].*'), 0)::DOUBLE AS '\0',
       coalesce(b_review_count, 0) AS b_review_count,
       coalesce(b_stars, (SELECT mu FROM global_mean_rating)) AS b_stars,
       coalesce(b_is_open, 0) AS b_is_open,
       coalesce(attribute_values, (SELECT list(0::DOUBLE) FROM attribute_vocabulary), [])
           AS attribute_values,
       coalesce(COLUMNS('^(checkin|photo|tip)_.*'), 0) AS '\0'
FROM labelled_pairs
LEFT JOIN of_users USING (user_id)
LEFT JOIN business_feature_table USING (business_id)
