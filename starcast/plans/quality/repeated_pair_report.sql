SELECT user_id, business_id,
       count(*) FILTER (pair_table = 'train_pairs') AS train_rows,
       count(*) FILTER (pair_table = 'test_pairs') AS test_rows,
       min(label) AS lowest_rating, max(label) AS highest_rating
FROM labelled_pairs
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
GROUP BY user_id, business_id HAVING count(*) > 1
