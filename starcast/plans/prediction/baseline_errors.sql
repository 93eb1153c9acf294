SELECT label, abs(label - prediction::DOUBLE) AS miss
FROM labelled_pairs JOIN baseline_prediction_csv USING (line_no)
WHERE pair_table = 'test_pairs'
