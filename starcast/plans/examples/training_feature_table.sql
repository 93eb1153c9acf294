SELECT * EXCLUDE (pair_table)
FROM pair_features WHERE pair_table = 'train_pairs' AND label IS NOT NULL
