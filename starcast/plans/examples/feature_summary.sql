SELECT pair_table, idx, feature, count(*) AS example_count,
       count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       if(min(value) = max(value), 0, stddev_pop(value)) AS stddev_value
FROM feature_values GROUP BY pair_table, idx, feature
