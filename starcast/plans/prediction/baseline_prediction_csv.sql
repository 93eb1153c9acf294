SELECT test_pairs.line_no, user_id, business_id,
       coalesce(average_stars, mu) + coalesce(business.stars, mu) - mu AS raw_score,
       printf('%.2f', least(5, greatest(1, raw_score))) AS prediction
FROM test_pairs
LEFT JOIN current_users USING (user_id)
LEFT JOIN current_businesses AS business USING (business_id)
JOIN global_mean_rating ON true
