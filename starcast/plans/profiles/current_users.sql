SELECT * FROM complete_users
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
