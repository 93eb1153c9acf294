WITH cells AS (
    SELECT word.attribute, rated.business_id, label,
           CASE WHEN encoded IS NULL THEN 'absent' WHEN encoded = 0 THEN 'zero' ELSE 'nonzero' END
               AS presence
    FROM rated_train_pairs AS rated
    JOIN business_profiles USING (business_id)
    JOIN attribute_vocabulary AS word ON true
    LEFT JOIN attribute_entries AS entry
        ON entry.business_id = rated.business_id AND entry.attribute = word.attribute
)
SELECT attribute, presence, count(label) AS rating_count,
       count(DISTINCT business_id) AS business_count, avg(label) AS mean_rating
FROM (SELECT attribute, unnest(['nonzero', 'zero', 'absent']) AS presence FROM attribute_vocabulary)
LEFT JOIN cells USING (attribute, presence)
GROUP BY attribute, presence
