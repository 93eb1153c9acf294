SELECT line_no, user_id, business_id, label
FROM labelled_pairs WHERE pair_table = 'train_pairs' AND label IS NOT NULL
