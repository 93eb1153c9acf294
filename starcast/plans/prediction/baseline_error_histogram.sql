SELECT bucket, count(miss) AS pairs,
       count(miss) / nullif((SELECT count(miss) FROM baseline_errors), 0) AS share
FROM (VALUES ('>=0 and <1', 0, 1), ('>=1 and <2', 1, 2), ('>=2 and <3', 2, 3),
             ('>=3 and <4', 3, 4), ('>=4', 4, 'inf'::DOUBLE)) AS buckets(bucket, low, high)
LEFT JOIN baseline_errors ON miss >= low AND miss < high
GROUP BY bucket
