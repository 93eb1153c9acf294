WITH rated AS (
    SELECT * FROM rated_train_pairs WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)
SELECT line_no, user_id, business_id, label,
       count(label) OVER other_businesses AS user_other_count,
       avg(label) OVER other_businesses AS user_other_mean,
       count(label) OVER other_users AS business_other_count,
       avg(label) OVER other_users AS business_other_mean
FROM rated
WINDOW other_businesses AS (
           PARTITION BY user_id ORDER BY business_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
       other_users AS (
           PARTITION BY business_id ORDER BY user_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
