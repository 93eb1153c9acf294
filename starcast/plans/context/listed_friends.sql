SELECT DISTINCT user_id, element.value ->> '$' AS friend_id
FROM current_users, json_each(if(try(json_type(friends)) = 'ARRAY', friends, '[]')) AS element
WHERE element.type = 'VARCHAR' AND friend_id != user_id
