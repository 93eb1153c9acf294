SELECT pair_table, line_no, user_id, business_id,
       CASE WHEN regexp_full_match(stars, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(stars AS DOUBLE))
            THEN stars::DOUBLE END AS label
FROM (SELECT 'train_pairs' AS pair_table, * FROM train_pairs
      UNION ALL
      SELECT 'test_pairs', * FROM test_pairs)
