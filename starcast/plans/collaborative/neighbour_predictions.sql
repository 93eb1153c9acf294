WITH means AS (
    SELECT business_id, avg(rating) AS mean FROM rating_matrix GROUP BY business_id
), neighbours AS (
    SELECT business_a AS business_id, business_b AS neighbour, similarity FROM business_similarity
    UNION ALL
    SELECT business_b, business_a, similarity FROM business_similarity
), pulls AS (
    SELECT line_no, count(*) AS found,
           sum(similarity * (rating - mean)) / (1 + sum(similarity)) AS pull
    FROM test_pairs AS asked
    JOIN rating_matrix AS given ON given.user_id = asked.user_id
    JOIN neighbours ON neighbours.business_id = asked.business_id AND neighbour = given.business_id
    JOIN means ON means.business_id = neighbour
    WHERE similarity > 0.000001
    GROUP BY line_no
)
SELECT line_no, user_id, business_id, coalesce(found, 0) AS neighbour_count,
       least(5, greatest(1, coalesce(pull, 0)
             + coalesce(mean, (SELECT avg(rating) FROM rating_matrix), 3.75))) AS prediction
FROM test_pairs LEFT JOIN pulls USING (line_no) LEFT JOIN means USING (business_id)
