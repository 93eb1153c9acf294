SELECT line_no, asked.user_id, asked.business_id,
       count(friend_id) AS distinct_friends, count(rating) AS friends_rated,
       avg(rating) AS friend_mean
FROM test_pairs AS asked
LEFT JOIN listed_friends AS listed ON listed.user_id = asked.user_id
LEFT JOIN rating_matrix AS given
    ON given.user_id = friend_id AND given.business_id = asked.business_id
GROUP BY 1, 2, 3
