SELECT user_id, business_id, label AS rating
FROM rated_train_pairs WHERE user_id IS NOT NULL AND business_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
