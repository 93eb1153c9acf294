SELECT * EXCLUDE (pair_table) REPLACE (NULL::DOUBLE AS label)
FROM pair_features WHERE pair_table = 'test_pairs'
