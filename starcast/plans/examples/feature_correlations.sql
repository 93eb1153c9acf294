WITH variables AS (
    SELECT line_no, idx, feature, value FROM feature_values WHERE pair_table = 'train_pairs'
    UNION ALL
    SELECT line_no, (34 + len(attribute_values))::INTEGER, 'label', label
    FROM training_feature_table
)
SELECT a.idx AS idx_a, b.idx AS idx_b, a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM variables AS a JOIN variables AS b ON a.line_no = b.line_no AND a.idx < b.idx
GROUP BY 1, 2, 3, 4
