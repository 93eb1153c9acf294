SELECT a.business_id AS business_a, b.business_id AS business_b,
       count(*) AS co_raters, corr(a.rating, b.rating) AS similarity
FROM rating_matrix AS a
JOIN rating_matrix AS b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2
HAVING count(*) >= 3 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
