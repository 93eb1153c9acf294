SELECT * FROM complete_checkins
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
