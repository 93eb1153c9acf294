WITH kinds AS (
    SELECT business_id,
           [trim(piece, ' ') FOR piece IN string_split(categories, ',') IF trim(piece, ' ') != '']
               AS names
    FROM current_businesses
)
SELECT asked.line_no, asked.user_id, asked.business_id,
       count(label) AS history_count, avg(label) AS history_mean,
       count(label) FILTER (list_has_any(own.names, other.names)) AS similar_count,
       avg(label) FILTER (list_has_any(own.names, other.names)) AS similar_mean
FROM test_pairs AS asked
LEFT JOIN rated_train_pairs AS past
    ON past.user_id = asked.user_id AND past.business_id IS NOT NULL
    AND past.business_id IS DISTINCT FROM asked.business_id
LEFT JOIN kinds AS own ON own.business_id = asked.business_id
LEFT JOIN kinds AS other ON other.business_id = past.business_id
GROUP BY 1, 2, 3
