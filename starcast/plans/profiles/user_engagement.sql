SELECT user_id,
       ln(1 + tenure_days) AS log_tenure,
       review_count / greatest(tenure_days, 1) AS reviews_per_day,
       fans / greatest(review_count, 1) AS fans_per_review,
       useful / greatest(review_count, 1) AS useful_per_review
FROM user_profiles
